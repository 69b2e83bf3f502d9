standardised AS (
    SELECT * REPLACE (
               {{collapsed review_text}} AS review_text,
               coalesce(user_name, 'Anonymous') AS user_name,
               coalesce(thumbs_up, 0) AS thumbs_up
           ),
           {{time review_date}} AS review_time
    FROM {{nulled $1}}
),
checked AS (
    SELECT * REPLACE (review_time::DATE AS review_date),
           year(review_time)::INTEGER AS review_year,
           month(review_time)::INTEGER AS review_month,
           length(review_text)::INTEGER AS text_length,
           CASE WHEN review_text IS NULL OR rating IS NULL OR bank_name IS NULL THEN 'missing'
                WHEN review_text = '' THEN 'empty'
                WHEN rating NOT BETWEEN 1 AND 5 THEN 'invalid' END AS reason
    FROM standardised
),
cleaned AS (SELECT *, floor(rating)::INTEGER AS stars FROM checked WHERE reason IS NULL),
banked AS (SELECT * FROM cleaned WHERE bank_code IS NOT NULL)
