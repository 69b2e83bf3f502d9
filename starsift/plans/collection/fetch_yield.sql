WITH {{landed}},
sightings AS (
    SELECT *, row_number() OVER (PARTITION BY bank_code, review_id ORDER BY fetched_at, line_id) AS nth
    FROM landed
    WHERE {{present review_id}} IS NOT NULL
)
SELECT bank_code, date_trunc('month', fetched_at)::DATE AS month, count(*) AS lines,
       count(*) FILTER (nth = 1) AS new_reviews, new_reviews / lines * 100 AS yield_pct
FROM sightings
GROUP BY bank_code, month
