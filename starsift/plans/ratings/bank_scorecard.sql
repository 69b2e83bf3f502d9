WITH {{cleaning raw_reviews}}
SELECT bank_code, count(*) AS reviews, avg(rating) AS mean_rating,
       avg(if(rating <= 2, 100, 0)) AS complaint_pct, avg(if(rating >= 4, 100, 0)) AS praise_pct,
       weighted_avg(rating, 1 + greatest(thumbs_up, 0)::DOUBLE) AS weighted_rating,
       rank() OVER (ORDER BY round(avg(rating), 9) DESC)::INTEGER AS rating_rank
FROM banked
GROUP BY bank_code
