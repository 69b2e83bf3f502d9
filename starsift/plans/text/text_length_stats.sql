WITH {{cleaning raw_reviews}}
SELECT bank_code, count(*) AS reviews, avg(text_length) AS mean_length, median(text_length) AS median_length,
       min(text_length) AS min_length, max(text_length) AS max_length
FROM banked
GROUP BY ALL
