WITH {{landed}},
lags AS (
    SELECT bank_code, date_diff('microsecond', {{time review_date}}, fetched_at) / 3.6e9 AS waited
    FROM landed
    WHERE {{present review_id}} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bank_code, review_id ORDER BY fetched_at, line_id) = 1
)
SELECT bank_code, count(*) AS reviews, quantile_cont(waited, 0.5) AS median_hours,
       quantile_cont(waited, 0.95) AS p95_hours, count(*) FILTER (waited > 168) AS late,
       count(*) FILTER (waited < 0) AS future_dated
FROM lags
WHERE waited IS NOT NULL
GROUP BY ALL
