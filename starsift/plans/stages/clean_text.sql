WITH {{cleaning raw_reviews}}
SELECT review_id, coalesce(review_text, '') AS review_text FROM checked
