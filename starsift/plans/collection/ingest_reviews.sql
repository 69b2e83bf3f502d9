WITH {{landed}}
SELECT {{raw_columns}} FROM collected
