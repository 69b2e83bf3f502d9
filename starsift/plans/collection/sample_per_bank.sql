WITH {{landed}}
SELECT bank_code, position, bank_name, review_id, repeat('⭐', floor(rating)::BIGINT) AS stars,
       review_text[:200] || '...' AS preview, review_date
FROM collected
WHERE position <= 3
