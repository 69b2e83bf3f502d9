WITH {{landed}},
saved AS {{nulled raw_reviews}},
winners AS (
    SELECT {{raw_columns}} FROM {{nulled landed}}
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY fetched_at DESC, line_id DESC) = 1
),
both_tables AS (
    SELECT -1 AS side, * FROM saved
    UNION ALL SELECT 1, * FROM saved ANTI JOIN winners USING (review_id)
    UNION ALL SELECT 1, * FROM winners
),
{{cleaning both_tables}},
labelled AS (
    SELECT *, CASE WHEN min(side) OVER review = 1 THEN 'inserted'
                   WHEN max(side) OVER review = -1 THEN 'deleted' ELSE 'updated' END AS action
    FROM cleaned
    WINDOW review AS (PARTITION BY review_id)
)
SELECT action, sum(side)::BIGINT AS delta, {{processed_columns}} FROM labelled GROUP BY ALL HAVING delta != 0
