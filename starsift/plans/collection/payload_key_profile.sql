WITH lines AS (
    SELECT date_trunc('month', fetched_at)::DATE AS month, if({{is_object payload}}, payload, NULL) AS body
    FROM review_payloads
    WHERE body IS NOT NULL
),
read_keys AS (
    SELECT unnest(['reviewId', 'content', 'score', 'at', 'userName', 'thumbsUpCount', 'replyContent',
                   'reviewCreatedVersion']) AS payload_key
),
all_keys AS (SELECT * FROM read_keys UNION SELECT unnest(json_keys(body)) FROM lines),
cells AS (
    SELECT month, payload_key, json_type(body, '/' || replace(replace(payload_key, '~', '~0'), '/', '~1')) AS kind
    FROM (SELECT *, unnest((SELECT list(payload_key) FROM all_keys)) AS payload_key FROM lines)
)
SELECT month, payload_key, payload_key IN (SELECT * FROM read_keys) AS expected,
       count(*) FILTER (kind IS NULL) AS absent,
       count(*) FILTER (kind = 'NULL') AS "nulls",
       count(*) FILTER (kind != 'NULL') AS filled
FROM cells
GROUP BY month, payload_key
