WITH {{landed}},
sightings AS (
    SELECT bank_code, review_id, lines.fetched_at, {{time review_date}} AS written,
           coalesce({{collapsed reply_content}} != '', false) AS replies,
           if({{is_object payload}}, payload, NULL)->>'repliedAt' AS replied_at
    FROM {{nulled landed}} AS lines JOIN review_payloads USING (line_id)
),
reviews AS (
    SELECT bank_code, bool_or(replies) AS answered,
           epoch_us(if(answered, min({{time replied_at}}) FILTER (replies), max(fetched_at))) - epoch_us(min(written)) AS wait
    FROM sightings
    WHERE review_id IS NOT NULL
    GROUP BY bank_code, review_id
),
waits AS (
    SELECT bank_code, hours, count(*) FILTER (answered) AS answered,
           (sum(count(*)) OVER (PARTITION BY bank_code ORDER BY hours DESC))::BIGINT AS waiting
    FROM (SELECT *, (wait + 3599999999) // 3600000000 AS hours FROM reviews WHERE wait >= 0)
    GROUP BY bank_code, hours
)
SELECT bank_code, hours, waiting, answered,
       100 * (1 - product(1 - answered / waiting) OVER (PARTITION BY bank_code ORDER BY hours)) AS answered_pct
FROM waits
