SELECT * EXCLUDE (retention_rate, error_rate, quality_grade) FROM (SELECT {{funnel_counts}} FROM {{raw_with_reason}})
