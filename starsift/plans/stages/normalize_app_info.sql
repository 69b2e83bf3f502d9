WITH {{snapshots}}
SELECT snapshot_id, app_id, title, score, ratings, reviews, installs FROM shaped_listings
