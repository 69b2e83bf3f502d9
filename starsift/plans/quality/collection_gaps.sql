WITH {{cleaning raw_reviews}},
busy AS (SELECT DISTINCT bank_code, review_date FROM checked WHERE bank_code IS NOT NULL AND review_date IS NOT NULL)
SELECT a.bank_code, a.review_date + 1 AS gap_start, b.review_date - 1 AS gap_end,
       (b.review_date - a.review_date - 1)::INTEGER AS days
FROM busy a ASOF JOIN busy b ON a.bank_code = b.bank_code AND a.review_date < b.review_date
WHERE b.review_date - a.review_date > 7
