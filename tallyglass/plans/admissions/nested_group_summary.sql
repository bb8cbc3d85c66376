-- The first entrance score summarised at three depths of grouping.
WITH candidates AS (
    SELECT kt, kv, coalesce(if(isnan(dt), NULL, dt), 0) AS dt, if(isnan(dh1), NULL, dh1) AS x
    FROM admissions WHERE kt IS NOT NULL
), nested AS (
    SELECT 1 AS depth, kt, NULL AS kv, NULL AS dt, x FROM candidates
    UNION ALL SELECT 2, kt, kv, NULL, x FROM candidates WHERE kv IS NOT NULL
    UNION ALL SELECT 3, kt, kv, dt, x FROM candidates WHERE kv IS NOT NULL
)
SELECT depth, kt, kv, dt, count(x) AS n, coalesce(sum(x), 0) AS total, avg(x) AS mean, min(x) AS lowest,
       max(x) AS highest, stddev_samp(x) AS std,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
FROM nested
GROUP BY ALL
