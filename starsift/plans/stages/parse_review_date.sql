SELECT review_id, review_date, {{time review_date}} AS review_time FROM raw_reviews
