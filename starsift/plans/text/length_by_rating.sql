WITH {{cleaning raw_reviews}}
SELECT stars, count(*) AS reviews, avg(text_length) AS mean_length, quantile_cont(text_length, 0.25) AS q1_length,
       quantile_cont(text_length, 0.5) AS median_length, quantile_cont(text_length, 0.75) AS q3_length,
       avg(thumbs_up) AS mean_thumbs_up, nullif(corr(text_length, thumbs_up), 'NaN') AS length_thumbs_corr
FROM cleaned
GROUP BY ALL
