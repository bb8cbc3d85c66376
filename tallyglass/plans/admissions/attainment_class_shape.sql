-- The centre and shape of the first maths mark within each attainment class.
WITH cells AS (
    SELECT CASE WHEN t1 < 5 THEN 'weak' WHEN t1 < 7 THEN 'average' WHEN t1 < 8 THEN 'fair' ELSE 'good' END AS t1_class,
           t1 AS x, count(*) OVER (PARTITION BY t1) AS uses
    FROM admissions WHERE t1 >= 0 AND NOT isnan(t1)
), measures AS (
    SELECT t1_class,
           count(x) AS n, avg(x) AS mean, median(x) AS median, first(x ORDER BY uses DESC, x) AS smallest_mode,
           if(min(x) < max(x), skewness(x), NULL) AS skewness, if(min(x) < max(x), kurtosis(x), NULL) AS kurtosis
    FROM cells
    GROUP BY t1_class
)
SELECT *,
       CASE WHEN mean - median > 1e-9 THEN 'right' WHEN median - mean > 1e-9 THEN 'left'
            WHEN n > 0 THEN 'symmetric' END AS lean,
       abs(skewness) > 1 AS is_skewed,
       CASE WHEN kurtosis > 1 THEN 'peaked' WHEN kurtosis < -1 THEN 'flat' WHEN kurtosis <= 1 THEN 'normal' END AS peak
FROM measures
