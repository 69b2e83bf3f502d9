sent_reviews AS (
    SELECT * EXCLUDE (body), json_keys(body) AS keys,
           body->>'reviewId' AS review_id,
           body->>'content' AS review_text,
           {{number (body->>'score')}} AS rating,
           body->>'at' AS review_date,
           body->>'userName' AS user_name,
           {{count (body->>'thumbsUpCount')}} AS thumbs_up,
           body->>'replyContent' AS reply_content,
           body->>'reviewCreatedVersion' AS app_id
    FROM (SELECT * EXCLUDE (payload), if({{is_object payload}}, payload, NULL) AS body FROM review_payloads)
    WHERE body IS NOT NULL
),
shaped_reviews AS (
    SELECT * EXCLUDE (keys) REPLACE (
               if('reviewId' IN keys, review_id, '') AS review_id,
               if('content' IN keys, review_text, '') AS review_text,
               if('score' IN keys, rating, 0) AS rating,
               if('at' IN keys, review_date, strftime(fetched_at, '%Y-%m-%d %H:%M:%S')) AS review_date,
               if('userName' IN keys, user_name, 'Anonymous') AS user_name,
               if('thumbsUpCount' IN keys, thumbs_up, 0) AS thumbs_up,
               if('reviewCreatedVersion' IN keys, app_id, 'N/A') AS app_id
           ),
           'Google Play' AS source
    FROM sent_reviews
),
landed AS (SELECT * FROM shaped_reviews JOIN bank_registry USING (package_id)),
home_landed AS (SELECT * FROM landed WHERE lang = 'en' AND country = 'et'),
collected AS (
    SELECT *, row_number() OVER (
        PARTITION BY bank_code ORDER BY {{time review_date}} DESC NULLS LAST, review_id NULLS LAST, line_id
    )::INTEGER AS position
    FROM home_landed
    QUALIFY position <= 400
)
