WITH {{cleaning raw_reviews}},
placed AS (
    SELECT *, if(rating <= 2, 'complaint', 'praise') AS side,
           row_number() OVER (
               ORDER BY thumbs_up DESC, review_date DESC NULLS LAST, review_id, review_text, rating
           ) AS place
    FROM banked
    WHERE review_id IS NOT NULL AND thumbs_up > 0 AND (rating <= 2 OR rating >= 4)
),
competing AS (SELECT * FROM placed QUALIFY place = min(place) OVER (PARTITION BY bank_code, side, review_id))
SELECT bank_code, side, row_number() OVER (PARTITION BY bank_code, side ORDER BY place)::INTEGER AS position,
       review_id, rating, thumbs_up, review_date, review_text
FROM competing
QUALIFY position <= 10
