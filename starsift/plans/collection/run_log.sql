WITH {{landed}},
{{snapshots}},
{{cleaning collected}},
counts AS (
    SELECT 'listing' AS entry, bank_code AS subject, count(app_id) AS amount, amount = 0 AS warning
    FROM bank_registry LEFT JOIN current_listings USING (bank_code) GROUP BY bank_code
    UNION ALL SELECT 'collected', bank_code, count(line_id), count(line_id) = 0
    FROM bank_registry LEFT JOIN collected USING (bank_code) GROUP BY bank_code
    UNION ALL SELECT *, amount > 0 FROM (
        SELECT 'missing', 'review_text', count(*) - count(review_text) AS amount FROM checked
        UNION ALL SELECT 'missing', 'rating', count(*) - count(rating) FROM checked
        UNION ALL SELECT 'missing', 'bank_name', count(*) - count(bank_name) FROM checked
        UNION ALL SELECT 'invalid_ratings', 'all', count(*) FROM checked WHERE reason = 'invalid'
    )
)
SELECT *, NULL::DATE AS first_date, NULL::DATE AS last_date FROM counts
UNION ALL SELECT 'after_missing', 'all', count(*), false, min(review_date), max(review_date)
FROM checked WHERE reason IS DISTINCT FROM 'missing'
UNION ALL SELECT 'final', 'all', count(*), false, min(review_date), max(review_date) FROM cleaned
