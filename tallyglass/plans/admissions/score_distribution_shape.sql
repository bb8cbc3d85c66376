-- The centre and shape of every score's distribution.
WITH cells AS (
    SELECT column_name, x, count(*) OVER (PARTITION BY column_name, x) AS uses
    FROM admissions UNPIVOT (x FOR column_name IN (COLUMNS('^.+[1-6]$')))
    WHERE NOT isnan(x)
), measures AS (
    SELECT column_name,
           count(x) AS n, avg(x) AS mean, median(x) AS median, first(x ORDER BY uses DESC, x) AS smallest_mode,
           if(min(x) < max(x), skewness(x), NULL) AS skewness, if(min(x) < max(x), kurtosis(x), NULL) AS kurtosis
    FROM (SELECT column_name FROM (DESCRIBE admissions) WHERE regexp_matches(column_name, '[1-6]$'))
    LEFT JOIN cells USING (column_name)
    GROUP BY column_name
)
SELECT *,
       CASE WHEN mean - median > 1e-9 THEN 'right' WHEN median - mean > 1e-9 THEN 'left'
            WHEN n > 0 THEN 'symmetric' END AS lean,
       abs(skewness) > 1 AS is_skewed,
       CASE WHEN kurtosis > 1 THEN 'peaked' WHEN kurtosis < -1 THEN 'flat' WHEN kurtosis <= 1 THEN 'normal' END AS peak
FROM measures
