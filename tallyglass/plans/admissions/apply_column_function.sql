-- The mean of every score, over all candidates and per exam block.
WITH cells AS (
    SELECT kt, column_name, if(isnan(cell), NULL, cell) AS x
    FROM admissions UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^.+[1-6]$')))
)
SELECT 'kt' AS scope, kt, column_name, count(x) AS n, avg(x) AS result FROM cells WHERE kt IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'all', NULL, column_name, count(x), avg(x)
FROM (SELECT column_name FROM (DESCRIBE admissions) WHERE regexp_matches(column_name, '[1-6]$'))
LEFT JOIN cells USING (column_name)
GROUP BY column_name
