WITH {{cleaning raw_reviews}},
decided AS (
    SELECT cleaned.* EXCLUDE (bank_name), bank_registry.bank_name, package_id,
           CASE WHEN review_id IS NULL THEN 'no_id'
                WHEN package_id IS NULL THEN 'unknown_bank'
                WHEN row_number() OVER (
                         PARTITION BY review_id, package_id IS NULL
                         ORDER BY review_time DESC NULLS LAST, thumbs_up DESC, bank_code, review_text, rating
                     ) = 1 THEN 'loaded'
                ELSE 'duplicate' END AS status
    FROM cleaned LEFT JOIN bank_registry USING (bank_code)
)
SELECT status, review_id, bank_code, if(status = 'loaded', bank_name, NULL) AS bank_name,
       if(status = 'loaded', package_id, NULL) AS package_id, review_text, rating, review_date, thumbs_up
FROM decided
