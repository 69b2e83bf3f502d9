WITH {{cleaning raw_reviews}}
SELECT bank_code, count(*) AS reviews FROM banked GROUP BY ALL
