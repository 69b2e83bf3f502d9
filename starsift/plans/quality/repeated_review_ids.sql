SELECT review_id, count(*) AS copies, count(DISTINCT r) AS variants, count(DISTINCT rating) AS ratings,
       count(DISTINCT review_text) AS texts
FROM {{nulled raw_reviews}} r
WHERE review_id IS NOT NULL
GROUP BY ALL
HAVING copies > 1
