SELECT * FROM review_payloads WHERE {{is_object payload}}
