count(*) AS original_count,
count(*) FILTER (reason = 'missing') AS rows_removed_missing,
original_count - rows_removed_missing AS count_after_missing,
count(*) FILTER (reason = 'empty') AS empty_reviews_removed,
count_after_missing - empty_reviews_removed AS count_after_cleaning,
count(*) FILTER (reason = 'invalid') AS invalid_ratings_removed,
count_after_cleaning - invalid_ratings_removed AS final_count,
final_count / nullif(original_count, 0) * 100 AS retention_rate,
100 - retention_rate AS error_rate,
{{grade error_rate}} AS quality_grade
