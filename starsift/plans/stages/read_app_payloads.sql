WITH {{snapshots}}
SELECT snapshot_id, title, score, ratings, reviews, installs FROM sent_listings
