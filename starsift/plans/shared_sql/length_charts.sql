length_range AS (SELECT min(text_length)::DOUBLE AS lo, max(text_length)::DOUBLE AS hi FROM banked),
bins AS (
    SELECT bin::INTEGER AS bin,
           bin * ((hi - lo) / 50) + lo AS bin_start,
           if(bin = 49, hi, (bin + 1) * ((hi - lo) / 50) + lo) AS bin_end
    FROM (SELECT unnest(range(50)) AS bin, if(r.lo = r.hi, r.lo - 0.5, r.lo) AS lo,
                 if(r.lo = r.hi, r.hi + 0.5, r.hi) AS hi
          FROM length_range r)
),
binned AS (
    SELECT bank_code, bin, count(*) AS reviews FROM banked ASOF JOIN bins ON text_length >= bin_start GROUP BY ALL
),
histogram AS (
    SELECT bank_code, bin::INTEGER AS bin, bin_start, bin_end, coalesce(reviews, 0) AS reviews
    FROM (SELECT bank_code, unnest(range(50)) AS bin FROM (SELECT DISTINCT bank_code FROM banked))
    JOIN bins USING (bin)
    LEFT JOIN binned USING (bank_code, bin)
),
grid AS (
    SELECT *, (SELECT lo FROM length_range) + point * (SELECT hi - lo FROM length_range) / 199 AS length
    FROM (SELECT *, unnest(range(200))::INTEGER AS point
          FROM (SELECT bank_code, count(*) AS n, stddev_samp(text_length) * pow(count(*), -0.2) AS h
                FROM banked GROUP BY ALL HAVING min(text_length) < max(text_length)))
),
curves AS (
    SELECT bank_code, point, length, if(height < 1e-12, 0, height) AS density,
           density * n * (SELECT hi - lo FROM length_range) / 50 AS curve
    FROM (SELECT bank_code, point, length, n,
                 sum(exp(-pow((length - text_length) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS height
          FROM grid JOIN banked USING (bank_code)
          GROUP BY bank_code, point, length, n, h)
)
