WITH {{landed}}, {{cleaning landed}}, {{snapshots}},
scores AS (
    SELECT * FROM sent_listings
    WHERE score IS NOT NULL
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY package_id, lang, country, fetched_at)
)
SELECT line_id, bank_code, review_time, rating, snapshot_id, score AS store_score, rating - score AS rating_gap
FROM (SELECT * FROM cleaned WHERE review_time IS NOT NULL) r
ASOF LEFT JOIN scores s
    ON r.package_id = s.package_id AND r.lang = s.lang AND r.country = s.country AND r.review_time >= s.fetched_at
