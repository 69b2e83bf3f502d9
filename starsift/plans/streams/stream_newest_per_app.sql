WITH {{landed}}
SELECT bank_code, position, line_id, review_id, review_date, rating FROM collected
