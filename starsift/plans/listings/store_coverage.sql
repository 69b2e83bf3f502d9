WITH {{cleaning raw_reviews}},
counts AS (SELECT bank_code, count(*) AS n, avg(rating) AS mean_rating FROM cleaned GROUP BY ALL)
SELECT app_id, bank_code, coalesce(n, 0) AS collected,
       CASE WHEN reviews > 0 THEN collected / reviews * 100 END AS coverage_pct, mean_rating,
       CASE WHEN NOT isnan(score) AND score != 0 THEN score END AS store_score, mean_rating - store_score AS score_gap,
       CASE WHEN regexp_full_match(replace(installs, ',', ''), '[0-9]{1,18}\+?')
            THEN translate(installs, ',+', '')::BIGINT END AS min_installs
FROM app_info LEFT JOIN counts USING (bank_code)
