WITH {{cleaning raw_reviews}}
SELECT bank_code, count(*) AS reviews,
       row_number() OVER (ORDER BY count(*) DESC, bank_code NULLS LAST)::INTEGER AS position
FROM cleaned
GROUP BY bank_code
