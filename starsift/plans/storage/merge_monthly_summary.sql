WITH {{file_records}},
both_sources AS (
    SELECT false AS from_file, {{raw_columns}} FROM raw_reviews
    UNION ALL SELECT true, {{raw_columns}} FROM file_records
),
{{cleaning both_sources}}
SELECT bank_code, date_trunc('month', review_date)::DATE AS month, count(*) AS reviews,
       count(*) FILTER (from_file) AS added, avg(rating) AS mean_rating, avg(text_length) AS mean_length
FROM banked
WHERE review_date IS NOT NULL
GROUP BY ALL
