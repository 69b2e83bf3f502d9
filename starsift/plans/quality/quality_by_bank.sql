WITH {{cleaning raw_reviews}}
SELECT * EXCLUDE (count_after_missing, count_after_cleaning, retention_rate)
FROM (SELECT bank_code, {{funnel_counts}} FROM checked GROUP BY bank_code)
