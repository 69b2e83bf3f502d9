WITH {{landed}}, {{cleaning home_landed}}
SELECT c.bank_code,
       count(*) FILTER (reason IS NULL) AS reviews,
       avg(c.rating) FILTER (reason IS NULL) AS mean_rating,
       count(position) FILTER (reason IS NULL) AS capped_reviews,
       avg(newest.rating) FILTER (reason IS NULL) AS capped_rating,
       capped_rating - mean_rating AS bias
FROM checked c LEFT JOIN collected newest USING (line_id)
GROUP BY c.bank_code
