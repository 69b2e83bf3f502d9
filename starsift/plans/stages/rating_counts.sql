WITH {{cleaning raw_reviews}}
SELECT rating, count(*) AS reviews FROM cleaned GROUP BY ALL
