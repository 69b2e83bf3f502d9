WITH {{landed}}, {{cleaning collected}}, {{length_charts}}
SELECT 'ratings' AS chart, 'all' AS series, (row_number() OVER (ORDER BY rating) - 1)::INTEGER AS point,
       rating AS x, count(*)::DOUBLE AS y
FROM cleaned GROUP BY rating
UNION ALL SELECT 'banks', bank_code, 0, NULL, count(*) FROM banked GROUP BY bank_code
UNION ALL SELECT 'histogram', bank_code, bin, bin_start, reviews FROM histogram
UNION ALL SELECT 'density', bank_code, point, length, curve FROM curves
