WITH {{snapshots}},
closes AS (
    SELECT bank_code, date_trunc('month', fetched_at)::DATE AS month, fetched_at AS closed_at, ratings, reviews
    FROM home_snapshots
    WHERE ratings IS NOT NULL AND reviews IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bank_code, month ORDER BY fetched_at DESC, snapshot_id DESC) = 1
)
SELECT *, ratings - lag(ratings) OVER by_month AS new_ratings, reviews - lag(reviews) OVER by_month AS new_reviews,
       new_ratings / (date_diff('microsecond', lag(closed_at) OVER by_month, closed_at) / 86400e6) AS ratings_per_day
FROM closes
WINDOW by_month AS (PARTITION BY bank_code ORDER BY month)
