WITH {{cleaning raw_reviews}}
SELECT (SELECT count(*) FROM raw_reviews) AS original_count, count(*) AS final_count FROM cleaned
