-- Box-plot figures of the first maths mark by attainment class.
WITH points AS (
    SELECT CASE WHEN t1 < 5 THEN 'weak' WHEN t1 < 7 THEN 'average' WHEN t1 < 8 THEN 'fair' ELSE 'good' END AS t1_class,
           t1 AS x
    FROM admissions WHERE t1 >= 0 AND NOT isnan(t1)
), boxes AS (
    SELECT t1_class, count(*) AS n,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
           q3 - q1 AS iqr, round(q1 - 1.5 * iqr, 9) AS low_fence, round(q3 + 1.5 * iqr, 9) AS high_fence
    FROM points GROUP BY t1_class
)
SELECT boxes.*,
       min(x) FILTER (x BETWEEN low_fence AND high_fence) AS low_whisker,
       max(x) FILTER (x BETWEEN low_fence AND high_fence) AS high_whisker,
       count(*) FILTER (x NOT BETWEEN low_fence AND high_fence) AS n_outliers
FROM boxes JOIN points USING (t1_class)
GROUP BY ALL
