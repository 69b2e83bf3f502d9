WITH {{landed}}, {{cleaning home_landed}}
SELECT p.fetched_at::DATE AS fetch_day, count(*) AS lines, count(*) - count(c.line_id) AS unreadable,
       count(*) FILTER (reason = 'missing') AS missing, count(*) FILTER (reason = 'empty') AS empty,
       count(*) FILTER (reason = 'invalid') AS invalid, count(c.line_id) - count(reason) AS kept,
       100 - kept / lines * 100 AS error_rate, {{grade error_rate}} AS quality_grade
FROM review_payloads p
SEMI JOIN bank_registry USING (package_id)
LEFT JOIN checked c ON p.line_id = c.line_id
WHERE p.lang = 'en' AND p.country = 'et'
GROUP BY fetch_day
