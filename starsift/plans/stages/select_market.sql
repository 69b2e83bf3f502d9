SELECT * FROM review_payloads WHERE lang = 'en' AND country = 'et'
