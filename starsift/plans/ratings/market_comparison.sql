WITH {{landed}}, {{cleaning landed}},
latest AS (
    SELECT * FROM cleaned
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY bank_code, lang, country, review_id ORDER BY fetched_at DESC, line_id DESC
    ) = 1
),
banks AS (
    SELECT bank_code, count(*) AS total, avg(rating) FILTER (lang = 'en' AND country = 'et') AS home_rating
    FROM latest GROUP BY ALL
)
SELECT bank_code, lang, country, count(*) AS reviews, count(*) / total * 100 AS share_pct,
       avg(rating) AS mean_rating, home_rating
FROM latest JOIN banks USING (bank_code)
GROUP BY bank_code, lang, country, total, home_rating
