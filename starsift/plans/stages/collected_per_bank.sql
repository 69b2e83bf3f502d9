SELECT *, (SELECT count(*) FROM raw_reviews r WHERE r.bank_code = b.bank_code) AS collected FROM bank_registry b
