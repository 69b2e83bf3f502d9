WITH {{cleaning raw_reviews}}
SELECT review_year, review_month, error_rate, quality_grade
FROM (SELECT review_year, review_month, {{funnel_counts}} FROM checked GROUP BY review_year, review_month)
