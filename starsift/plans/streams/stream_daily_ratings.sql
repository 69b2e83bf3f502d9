WITH {{landed}}, {{cleaning home_landed}}
SELECT bank_code, review_date, count(*) AS reviews, count(*) FILTER (rating <= 2) AS complaints,
       avg(rating) AS mean_rating
FROM (SELECT DISTINCT bank_code, review_id, review_date, rating FROM cleaned)
WHERE review_id IS NOT NULL AND review_date IS NOT NULL
GROUP BY ALL
