WITH {{cleaning raw_reviews}}
SELECT bank_code, app_id AS version, count(*) AS reviews, avg(rating) AS mean_rating, min(review_date) AS first_date,
       lag(app_id) OVER releases AS previous_version, avg(rating) - lag(avg(rating)) OVER releases AS rating_change
FROM banked
WHERE regexp_full_match(app_id, '[0-9]{1,9}(\.[0-9]{1,9})*')
GROUP BY bank_code, app_id
WINDOW releases AS (PARTITION BY bank_code ORDER BY string_split(app_id, '.')::INTEGER[], app_id)
