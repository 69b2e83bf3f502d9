WITH {{cleaning raw_reviews}}
SELECT DISTINCT bank_code, review_date, count(*) OVER (PARTITION BY bank_code, review_date) AS reviews,
       count(*) OVER recent AS reviews_30d, avg(rating) OVER recent AS mean_rating_30d
FROM banked
WHERE review_date IS NOT NULL
WINDOW recent AS (PARTITION BY bank_code ORDER BY review_date RANGE INTERVAL 29 DAYS PRECEDING)
