-- Class frequencies, a histogram per class and the density curve of the first maths mark.
WITH marks AS (SELECT t1 AS v FROM admissions WHERE NOT isnan(t1)),
overall AS (
    SELECT count(*) AS total, min(v) < max(v) AS varies, min(v) - if(varies, 0, 0.5) AS lo, max(v) + if(varies, 0, 0.5) AS hi,
           (hi - lo) / 15 AS w, stddev_samp(v) * pow(greatest(count(*), 1), -0.2) AS h
    FROM marks
), grouped AS (
    SELECT 'all' AS group_name, v FROM marks
    UNION ALL
    SELECT CASE WHEN v < 5 THEN 'weak' WHEN v < 7 THEN 'average' WHEN v < 8 THEN 'fair' ELSE 'good' END, v FROM marks WHERE v >= 0
), curve AS (
    SELECT i, any_value(lo + i * (hi - lo) / 199) AS x,
           sum(w * exp(-pow((lo + i * (hi - lo) / 199 - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM marks, overall, range(200) AS points(i) WHERE varies GROUP BY i
)
SELECT 'frequency' AS chart, group_name, 0 AS point_no, NULL::DOUBLE AS x, NULL::DOUBLE AS x_end, count(*) AS n,
       count(*) / any_value(total) AS share, NULL::DOUBLE AS height
FROM grouped, overall GROUP BY group_name
UNION ALL
SELECT 'histogram', group_name, i::INT, any_value(lo + i * w), any_value(lo + i * w + w),
       count(*) FILTER (least(floor((v - lo) / w + 1e-9), 14) = i), NULL, NULL
FROM grouped, overall, range(15) AS bins(i) GROUP BY group_name, i
UNION ALL
SELECT 'density', 'all', i::INT, x, NULL, NULL, NULL, if(height < 1e-9, 0, height) FROM curve
