SELECT * REPLACE (
    coalesce(user_name, 'Anonymous') AS user_name,
    coalesce(thumbs_up, 0) AS thumbs_up,
    coalesce(reply_content, '') AS reply_content
)
FROM {{nulled raw_reviews}}
