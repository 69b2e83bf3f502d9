WITH {{landed}}
SELECT line_id, fetched_at, lang, country, {{raw_columns}} FROM landed
