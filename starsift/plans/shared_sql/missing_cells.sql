(
    SELECT column_name, missing,
           missing / nullif((SELECT count(*) FROM raw_reviews), 0) * 100 AS missing_pct,
           column_name IN ('review_text', 'rating', 'bank_name') AS critical
    FROM (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM {{nulled raw_reviews}})
    UNPIVOT (missing FOR column_name IN ({{raw_columns}}))
)
