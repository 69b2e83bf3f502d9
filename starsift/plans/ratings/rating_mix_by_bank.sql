WITH {{cleaning raw_reviews}},
marks AS (SELECT bank_code, stars AS given, unnest([1, 2, 3, 4, 5]) AS stars FROM banked),
overall AS (SELECT stars, avg(if(given = stars, 100, 0)) AS overall_pct FROM marks GROUP BY ALL)
SELECT bank_code, stars, count(*) FILTER (given = stars) AS reviews, avg(if(given = stars, 100, 0)) AS pct, overall_pct
FROM marks JOIN overall USING (stars)
GROUP BY ALL
