-- Each maths mark's count and share in each attainment class, zeros included.
WITH counts AS (
    SELECT t1,
           CASE WHEN t1 < 5 THEN 'weak' WHEN t1 < 7 THEN 'average' WHEN t1 < 8 THEN 'fair' ELSE 'good' END AS t1_class,
           count(*) AS n
    FROM admissions WHERE t1 >= 0 AND NOT isnan(t1) GROUP BY ALL
)
SELECT t1, t1_class, coalesce(n, 0) AS n, coalesce(n, 0) / total AS column_share
FROM (SELECT t1 FROM counts)
CROSS JOIN (SELECT t1_class, sum(n) AS total FROM counts GROUP BY ALL)
LEFT JOIN counts USING (t1, t1_class)
