SELECT retention_rate, error_rate FROM (SELECT {{funnel_counts}} FROM {{raw_with_reason}})
