WITH {{cleaning raw_reviews}}
SELECT 'after_missing' AS stage, count(*) AS reviews, count(*) - count(review_date) AS undated,
       min(review_date) AS first_date, max(review_date) AS last_date
FROM checked
WHERE reason IS DISTINCT FROM 'missing'
UNION ALL SELECT 'final', count(*), count(*) - count(review_date), min(review_date), max(review_date) FROM cleaned
