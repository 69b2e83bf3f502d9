WITH {{landed}}, {{cleaning landed}}
SELECT line_id, bank_code, review_id, lag(fetched_at) OVER fetches AS previous_fetched_at, fetched_at,
       lag(rating) OVER fetches AS old_rating, rating AS new_rating,
       coalesce({{collapsed reply_content}} != '', false) AS replied
FROM cleaned
WHERE review_id IS NOT NULL
WINDOW fetches AS (PARTITION BY bank_code, review_id ORDER BY fetched_at, line_id)
QUALIFY old_rating != new_rating
