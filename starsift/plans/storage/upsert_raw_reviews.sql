WITH {{landed}},
saved AS {{nulled raw_reviews}},
winners AS (
    SELECT {{raw_columns}} FROM {{nulled landed}}
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY fetched_at DESC, line_id DESC) = 1
)
SELECT 'kept' AS action, * FROM saved ANTI JOIN winners USING (review_id)
UNION ALL SELECT 'updated', * FROM winners SEMI JOIN saved USING (review_id)
UNION ALL SELECT 'inserted', * FROM winners ANTI JOIN saved USING (review_id)
