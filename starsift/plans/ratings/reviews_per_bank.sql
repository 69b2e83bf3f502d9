WITH {{cleaning raw_reviews}}
SELECT bank_name, count(*) AS reviews, row_number() OVER (ORDER BY count(*) DESC, bank_name)::INTEGER AS position
FROM cleaned
GROUP BY bank_name
