WITH {{snapshots}}
SELECT * REPLACE ({{present title}} AS title, {{present installs}} AS installs) FROM current_listings
