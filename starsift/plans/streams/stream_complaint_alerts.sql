WITH {{landed}}, {{cleaning home_landed}},
fresh AS (
    SELECT DISTINCT bank_code, review_id, review_time, rating FROM cleaned
    WHERE review_id IS NOT NULL AND review_time BETWEEN fetched_at - INTERVAL 96 HOURS AND fetched_at
)
SELECT bank_code, time_bucket(INTERVAL 6 HOURS, review_time) - to_hours(back) AS window_start, count(*) AS reviews,
       count(*) FILTER (rating <= 2) AS complaints, complaints >= 5 AND complaints > reviews / 2 AS alert
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM fresh)
GROUP BY bank_code, window_start
HAVING complaints > 0
