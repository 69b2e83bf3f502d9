SELECT regexp_replace(review_date, '[0-9]', '9', 'g') AS form, count(*) AS reviews,
       count(*) - count({{time review_date}}) AS unreadable
FROM {{nulled raw_reviews}}
GROUP BY form
