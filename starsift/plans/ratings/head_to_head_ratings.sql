WITH {{cleaning raw_reviews}},
verdicts AS (
    SELECT user_name, bank_code, rating FROM banked
    WHERE user_name != 'Anonymous'
    QUALIFY row_number() OVER (PARTITION BY user_name, bank_code ORDER BY review_date DESC NULLS LAST, rating) = 1
)
SELECT a.bank_code AS bank_a, b.bank_code AS bank_b, count(*) AS reviewers,
       count(*) FILTER (a.rating > b.rating) AS prefer_a, count(*) FILTER (a.rating < b.rating) AS prefer_b,
       count(*) FILTER (a.rating = b.rating) AS tied
FROM verdicts a JOIN verdicts b ON a.user_name = b.user_name AND a.bank_code < b.bank_code
GROUP BY ALL
