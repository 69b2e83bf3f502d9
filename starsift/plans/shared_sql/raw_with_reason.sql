(
    SELECT CASE WHEN {{present review_text}} IS NULL OR {{present bank_name}} IS NULL
                     OR rating IS NULL OR isnan(rating) THEN 'missing'
                WHEN {{collapsed review_text}} = '' THEN 'empty'
                WHEN rating NOT BETWEEN 1 AND 5 THEN 'invalid' END AS reason,
           * REPLACE (CASE WHEN NOT isnan(rating) THEN rating END AS rating)
    FROM raw_reviews
)
