WITH {{snapshots}},
closes AS (
    SELECT bank_code, fetched_at::DATE AS fetch_day, score FROM home_snapshots
    WHERE score BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY bank_code, fetch_day ORDER BY fetched_at DESC, snapshot_id DESC) = 1
)
SELECT c.*, p.fetch_day AS previous_day, p.score AS previous_score
FROM closes c ASOF JOIN closes p ON c.bank_code = p.bank_code AND c.fetch_day > p.fetch_day
WHERE p.score - c.score > 0.05::DOUBLE
