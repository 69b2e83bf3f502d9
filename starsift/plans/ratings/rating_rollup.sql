WITH {{cleaning raw_reviews}}
SELECT CASE grouping(bank_name, review_year, review_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'bank' ELSE 'all' END AS level,
       bank_name, review_year, review_month, count(*) AS reviews, avg(rating) AS mean_rating,
       avg(text_length) AS mean_length, sum(thumbs_up)::BIGINT AS thumbs_up
FROM cleaned
GROUP BY ROLLUP (bank_name, review_year, review_month)
HAVING count(*) > 0
