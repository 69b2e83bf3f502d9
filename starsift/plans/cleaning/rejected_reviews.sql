SELECT * FROM {{raw_with_reason}} WHERE reason IS NOT NULL
