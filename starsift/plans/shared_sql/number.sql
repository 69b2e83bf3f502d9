CASE WHEN regexp_full_match($1, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') AND isfinite(try_cast($1 AS DOUBLE))
     THEN try_cast($1 AS DOUBLE) END
