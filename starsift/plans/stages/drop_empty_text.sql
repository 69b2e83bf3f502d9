SELECT * EXCLUDE (reason) FROM {{raw_with_reason}} WHERE reason IS NULL OR reason = 'invalid'
