SELECT review_id, review_text[:200] || '...' AS preview FROM raw_reviews
