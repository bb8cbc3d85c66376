-- The first maths mark in 15 equal bins.
WITH marks AS (
    SELECT t1 AS x FROM admissions WHERE NOT isnan(t1)
), span AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM marks HAVING count(*) > 0
), counts AS (
    SELECT least(floor((x - lo) / (hi - lo) * 15 + 1e-9), 14)::INT AS bin, count(*) AS n FROM marks, span GROUP BY ALL
)
SELECT bin::INT AS bin, lo + bin * (hi - lo) / 15 AS bin_low, lo + (bin + 1) * (hi - lo) / 15 AS bin_high,
       coalesce(n, 0) AS n
FROM span CROSS JOIN range(15) bins(bin) LEFT JOIN counts USING (bin)
