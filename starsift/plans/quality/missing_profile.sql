SELECT * FROM {{missing_cells}}
