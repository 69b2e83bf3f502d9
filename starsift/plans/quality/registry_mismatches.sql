WITH strays AS (SELECT * FROM {{nulled raw_reviews}} ANTI JOIN bank_registry USING (bank_code, bank_name))
SELECT s.bank_code, s.bank_name,
       CASE WHEN s.bank_code IS NULL THEN 'code_missing' WHEN r.bank_code IS NULL THEN 'code_unknown'
            WHEN s.bank_name IS NULL THEN 'name_missing' ELSE 'name_differs' END AS problem,
       r.bank_name AS registered_name, count(*) AS reviews
FROM strays s LEFT JOIN bank_registry r ON s.bank_code = r.bank_code
GROUP BY ALL
