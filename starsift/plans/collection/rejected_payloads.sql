SELECT *, if(coalesce(payload, '') = '', 'no_payload', 'not_an_object') AS reason
FROM (SELECT 'review' AS feed, * FROM review_payloads UNION ALL SELECT 'app', * FROM app_payloads)
WHERE NOT {{is_object payload}}
