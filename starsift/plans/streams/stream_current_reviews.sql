WITH {{landed}}, {{cleaning home_landed}}
SELECT bank_code, review_id, review_text, rating, review_date, thumbs_up,
       min(fetched_at) OVER review AS first_fetched_at, max(fetched_at) OVER review AS last_fetched_at,
       count(*) OVER review AS sightings
FROM cleaned
WHERE review_id IS NOT NULL
WINDOW review AS (PARTITION BY bank_code, review_id)
QUALIFY row_number() OVER (PARTITION BY bank_code, review_id ORDER BY fetched_at DESC, line_id DESC) = 1
