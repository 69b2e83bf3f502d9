SELECT * REPLACE (CASE WHEN NOT isnan(rating) THEN rating END AS rating) FROM raw_reviews WHERE bank_code = 'QUORV'
