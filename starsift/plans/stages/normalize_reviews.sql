WITH {{landed}}
SELECT line_id, review_id, review_text, rating, review_date, user_name, thumbs_up, reply_content, app_id, source
FROM shaped_reviews
