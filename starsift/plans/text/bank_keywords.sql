WITH {{cleaning raw_reviews}},
texts AS (SELECT bank_code, regexp_extract_all(lower(review_text), '\p{L}{3,}') AS words FROM banked),
uses AS (
    SELECT bank_code, word, count(*) AS occurrences
    FROM (SELECT bank_code, unnest(words) AS word FROM texts) GROUP BY ALL
),
reach AS (
    SELECT word, count(*) AS rows_with_word FROM (SELECT unnest(list_distinct(words)) AS word FROM texts) GROUP BY ALL
),
scored AS (
    SELECT *, occurrences * ln((SELECT count(*) FROM texts) / rows_with_word) AS score FROM uses JOIN reach USING (word)
)
SELECT bank_code, row_number() OVER (PARTITION BY bank_code ORDER BY round(score, 6) DESC, word)::INTEGER AS position,
       word, occurrences, rows_with_word, score
FROM scored
QUALIFY position <= 20
