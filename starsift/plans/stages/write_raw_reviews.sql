WITH {{landed}}
SELECT {{raw_columns}} FROM {{nulled collected}}
