(
    SELECT * REPLACE (
        {{present review_id}} AS review_id,
        {{present review_text}} AS review_text,
        CASE WHEN NOT isnan(rating) THEN rating END AS rating,
        {{present review_date}} AS review_date,
        {{present user_name}} AS user_name,
        {{present reply_content}} AS reply_content,
        {{present bank_code}} AS bank_code,
        {{present bank_name}} AS bank_name,
        {{present app_id}} AS app_id,
        {{present source}} AS source
    )
    FROM $1
)
