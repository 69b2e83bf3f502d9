SELECT * EXCLUDE (reason) FROM {{raw_with_reason}} WHERE reason = 'invalid'
