WITH {{cleaning raw_reviews}}
SELECT review_id, coalesce(text_length, 0) AS text_length FROM checked
