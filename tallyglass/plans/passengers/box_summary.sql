-- Box-plot figures of ages by class and of maths marks by sex.
WITH points AS (
    SELECT 'age_by_pclass' AS chart, pclass::VARCHAR AS group_value, age AS x FROM passengers WHERE NOT isnan(age)
    UNION ALL SELECT 't1_by_gt', gt, t1 FROM admissions WHERE NOT isnan(t1)
), boxes AS (
    SELECT chart, group_value, count(*) AS n,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
           q3 - q1 AS iqr, round(q1 - 1.5 * iqr, 9) AS low_fence, round(q3 + 1.5 * iqr, 9) AS high_fence
    FROM points GROUP BY chart, group_value
)
SELECT boxes.*,
       min(x) FILTER (x BETWEEN low_fence AND high_fence) AS low_whisker,
       max(x) FILTER (x BETWEEN low_fence AND high_fence) AS high_whisker,
       count(*) FILTER (x NOT BETWEEN low_fence AND high_fence) AS n_outliers
FROM boxes JOIN points USING (chart, group_value)
GROUP BY ALL
