SELECT coalesce(reason, 'kept') AS outcome, count(*) AS reviews,
       round_even(10000 * count(*) / (SELECT count(*) FROM raw_reviews), 0) / 100 AS pct_shown
FROM {{raw_with_reason}}
GROUP BY reason
