CASE WHEN $1 < 5 THEN 'EXCELLENT' WHEN $1 < 10 THEN 'GOOD' WHEN $1 >= 10 THEN 'NEEDS ATTENTION' END
