WITH {{cleaning raw_reviews}}
SELECT row_number() OVER (ORDER BY rating DESC)::INTEGER AS position, rating,
       repeat('⭐', floor(rating)::INTEGER) AS stars, count(*) AS reviews,
       count(*) / (SELECT count(*) FROM cleaned) * 100 AS pct,
       round_even(1000 * count(*) / (SELECT count(*) FROM cleaned), 0) / 10 AS pct_shown
FROM cleaned
GROUP BY rating
