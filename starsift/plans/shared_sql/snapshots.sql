sent_listings AS (
    SELECT * EXCLUDE (body), json_keys(body) AS keys,
           body->>'title' AS title,
           {{number (body->>'score')}} AS score,
           {{count (body->>'ratings')}} AS ratings,
           {{count (body->>'reviews')}} AS reviews,
           body->>'installs' AS installs
    FROM (SELECT * EXCLUDE (payload), if({{is_object payload}}, payload, NULL) AS body FROM app_payloads)
    WHERE body IS NOT NULL
),
shaped_listings AS (
    SELECT package_id AS app_id, * REPLACE (
        if('title' IN keys, title, 'N/A') AS title,
        if('score' IN keys, score, 0) AS score,
        if('ratings' IN keys, ratings, 0) AS ratings,
        if('reviews' IN keys, reviews, 0) AS reviews,
        if('installs' IN keys, installs, 'N/A') AS installs
    )
    FROM sent_listings
),
home_snapshots AS (
    SELECT * FROM sent_listings JOIN bank_registry USING (package_id) WHERE lang = 'en' AND country = 'et'
),
current_listings AS (
    SELECT app_id, title, score, ratings, reviews, installs, bank_code, bank_name
    FROM shaped_listings JOIN bank_registry USING (package_id)
    WHERE lang = 'en' AND country = 'et'
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY fetched_at DESC, snapshot_id DESC) = 1
)
