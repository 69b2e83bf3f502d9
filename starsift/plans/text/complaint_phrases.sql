WITH {{cleaning raw_reviews}},
uses AS (
    SELECT bank_code, rating,
           unnest(list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])) AS phrase
    FROM (SELECT *, regexp_extract_all(lower(review_text), '\p{L}+') AS words FROM banked)
),
counted AS (
    SELECT bank_code, phrase, count(*) FILTER (rating <= 2) AS complaints, count(*) FILTER (rating >= 4) AS praises,
           (complaints + 1) / (praises + 1) AS ratio
    FROM uses GROUP BY bank_code, phrase HAVING complaints >= 2
)
SELECT bank_code,
       row_number() OVER (PARTITION BY bank_code ORDER BY ratio DESC, complaints DESC, phrase)::INTEGER AS position,
       phrase, complaints, praises, ratio
FROM counted
QUALIFY position <= 20
