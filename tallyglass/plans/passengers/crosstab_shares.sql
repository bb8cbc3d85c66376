-- Class against sex, with shares by row and by column.
WITH counts AS (
    SELECT pclass, CASE sex WHEN 'male' THEN 'M' WHEN 'female' THEN 'F' ELSE sex END AS sex, count(*) AS n
    FROM passengers WHERE pclass IS NOT NULL AND sex IS NOT NULL GROUP BY 1, 2
)
SELECT pclass, sex, coalesce(n, 0) AS n, coalesce(n, 0) / in_class AS row_share, coalesce(n, 0) / of_sex AS column_share
FROM (SELECT pclass, sum(n) AS in_class FROM counts GROUP BY ALL)
CROSS JOIN (SELECT sex, sum(n) AS of_sex FROM counts GROUP BY ALL)
LEFT JOIN counts USING (pclass, sex)
