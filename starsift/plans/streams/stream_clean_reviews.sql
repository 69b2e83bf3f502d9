WITH {{landed}}, {{cleaning home_landed}}
SELECT line_id, {{processed_columns}} FROM cleaned
