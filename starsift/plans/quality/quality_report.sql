WITH {{cleaning raw_reviews}}
SELECT {{funnel_counts}},
       count(*) FILTER (reason IS NULL AND review_date IS NULL) AS unparsed_dates,
       min(review_date) FILTER (reason IS NULL) AS first_date,
       max(review_date) FILTER (reason IS NULL) AS last_date,
       avg(text_length) FILTER (reason IS NULL) AS mean_length,
       median(text_length) FILTER (reason IS NULL) AS median_length,
       min(text_length) FILTER (reason IS NULL) AS min_length,
       max(text_length) FILTER (reason IS NULL) AS max_length
FROM checked
