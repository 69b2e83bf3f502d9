SELECT review_id, rating, CASE WHEN rating < 2 ** 31 / 3 THEN repeat('⭐', floor(greatest(rating, 0))::BIGINT) END AS stars
FROM {{nulled raw_reviews}}
