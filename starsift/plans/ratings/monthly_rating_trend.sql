WITH {{cleaning raw_reviews}},
monthly AS (
    SELECT bank_code, review_year, review_month, date_trunc('month', review_date) AS start,
           count(*) AS reviews, avg(rating) AS mean_rating
    FROM banked WHERE review_date IS NOT NULL GROUP BY ALL
)
SELECT m.* EXCLUDE (start), p.mean_rating AS previous_rating, m.mean_rating - p.mean_rating AS rating_change,
       sum(m.reviews) OVER (PARTITION BY m.bank_code ORDER BY m.start)::BIGINT AS reviews_to_date
FROM monthly m LEFT JOIN monthly p ON m.bank_code = p.bank_code AND m.start = p.start + INTERVAL 1 MONTH
