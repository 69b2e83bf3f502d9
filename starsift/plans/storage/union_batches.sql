WITH {{landed}}, {{file_records}}
SELECT 'archive' AS origin, {{raw_columns}} FROM {{nulled raw_reviews}}
UNION ALL SELECT 'file', {{raw_columns}} FROM file_records
UNION ALL SELECT 'payload', {{raw_columns}} FROM {{nulled landed}}
