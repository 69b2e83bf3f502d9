SELECT column_name, missing FROM {{missing_cells}} WHERE critical AND missing > 0
