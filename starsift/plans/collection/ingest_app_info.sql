WITH {{snapshots}}
SELECT * FROM current_listings
