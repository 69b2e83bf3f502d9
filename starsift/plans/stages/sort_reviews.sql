WITH {{cleaning raw_reviews}}
SELECT {{processed_columns}}
FROM cleaned
ORDER BY bank_code NULLS LAST, review_time DESC NULLS LAST, review_id NULLS LAST
