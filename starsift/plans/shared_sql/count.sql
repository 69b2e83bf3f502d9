CASE WHEN regexp_full_match($1, '-?(0|[1-9]\d*)(\.\d+)?') THEN try_cast(split_part($1, '.', 1) AS BIGINT)
     ELSE try_cast(trunc({{number $1}}) AS BIGINT) END
