WITH {{cleaning raw_reviews}}
SELECT bank_code, stars, count(*) AS reviews, count(*) FILTER ({{collapsed reply_content}} != '') AS replied,
       replied / reviews * 100 AS reply_pct
FROM banked
GROUP BY bank_code, stars
