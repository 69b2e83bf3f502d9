SELECT * FROM bank_registry ANTI JOIN raw_reviews USING (bank_code)
