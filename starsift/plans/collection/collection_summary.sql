WITH {{landed}}
SELECT bank_code, r.bank_name, count(line_id) AS collected, count(line_id) = 400 AS target_met,
       (SELECT count(*) FROM collected) AS total_collected
FROM bank_registry r LEFT JOIN collected USING (bank_code)
GROUP BY bank_code, r.bank_name
