-- A Gaussian kernel density of age for each class, on 200 points.
WITH ages AS (
    SELECT pclass, age FROM passengers WHERE NOT isnan(age)
), classes AS (
    SELECT pclass, count(*) AS n, min(age) AS lo, max(age) AS hi, stddev_samp(age) * pow(n, -1 / 5) AS bandwidth
    FROM ages GROUP BY pclass HAVING lo < hi
), grid AS (
    SELECT pclass, n, bandwidth, i::INT AS point_no, lo + i * (hi - lo) / 199 AS x FROM classes, range(200) points(i)
), curves AS (
    SELECT pclass, point_no, x, bandwidth,
           sum(exp(-pow((x - age) / bandwidth, 2) / 2) / (n * bandwidth * sqrt(2 * pi()))) AS density
    FROM grid JOIN ages USING (pclass) GROUP BY ALL
)
SELECT pclass, point_no, x, if(density < 1e-9, 0, density) AS density, bandwidth FROM curves
