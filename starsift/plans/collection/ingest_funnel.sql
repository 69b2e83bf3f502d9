WITH fates AS (
    SELECT package_id, bank_code,
           CASE WHEN NOT {{is_object payload}} THEN 'unreadable'
                WHEN lang != 'en' OR country != 'et' THEN 'other_market'
                WHEN bank_code IS NULL THEN 'unregistered' END AS fate
    FROM review_payloads LEFT JOIN bank_registry USING (package_id)
)
SELECT package_id, bank_code, count(*) AS lines,
       count(*) FILTER (fate = 'unreadable') AS unreadable,
       count(*) FILTER (fate = 'other_market') AS other_market,
       count(*) FILTER (fate = 'unregistered') AS unregistered,
       greatest(count(*) - count(fate) - 400, 0) AS over_cap,
       least(count(*) - count(fate), 400) AS kept
FROM fates
GROUP BY ALL
