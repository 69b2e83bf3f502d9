WITH {{snapshots}},
counted AS (
    SELECT * FROM home_snapshots
    WHERE {{present title}} IS NOT NULL AND {{present installs}} IS NOT NULL
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY bank_code, fetched_at)
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY bank_code ORDER BY fetched_at)
              - row_number() OVER (PARTITION BY bank_code, title, installs ORDER BY fetched_at) AS island
    FROM counted
)
SELECT bank_code, row_number() OVER runs::INTEGER AS period, title, installs, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER runs AS valid_to, count(*) AS snapshots
FROM islands
GROUP BY bank_code, title, installs, island
WINDOW runs AS (PARTITION BY bank_code ORDER BY min(fetched_at))
