CASE WHEN json_valid($1) THEN json_type($1) = 'OBJECT' ELSE false END
