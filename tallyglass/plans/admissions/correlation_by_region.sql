-- Covariance and correlation of maths mark and entrance score, overall and per region.
WITH pairs AS (
    SELECT kv, t1, dh1 FROM admissions WHERE NOT isnan(t1) AND NOT isnan(dh1)
)
SELECT if(grouping(kv) = 1, 'all', 'kv') AS scope, kv, count(*) AS n, covar_samp(t1, dh1) AS covariance,
       if(min(t1) < max(t1) AND min(dh1) < max(dh1), corr(t1, dh1), NULL) AS correlation
FROM pairs
GROUP BY ROLLUP (kv)
HAVING grouping(kv) = 1 OR kv IS NOT NULL
