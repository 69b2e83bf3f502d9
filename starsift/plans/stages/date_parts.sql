WITH {{cleaning raw_reviews}}
SELECT review_id, review_date, review_year, review_month FROM checked
