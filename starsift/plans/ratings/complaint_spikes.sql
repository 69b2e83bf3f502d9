WITH {{cleaning raw_reviews}}
SELECT DISTINCT bank_code, review_date,
       count(*) FILTER (rating <= 2) OVER (PARTITION BY bank_code, review_date) AS complaints,
       count(*) FILTER (rating <= 2) OVER earlier AS prior_complaints,
       complaints >= 5 AND 28 * complaints >= 3 * prior_complaints AS spike
FROM banked
WHERE review_date IS NOT NULL
WINDOW earlier AS (
    PARTITION BY bank_code ORDER BY review_date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY complaints > 0 AND review_date >= min(review_date) OVER (PARTITION BY bank_code) + 28
