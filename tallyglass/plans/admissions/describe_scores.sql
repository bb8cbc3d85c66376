-- Count, mean, deviation, extremes and quartiles of every measured column.
WITH cells AS (
    SELECT column_name, if(isnan(cell), NULL, cell) AS x
    FROM admissions UNPIVOT (cell FOR column_name IN (COLUMNS('^(.+[1-6]|dt)$')))
)
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS lowest,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS highest
FROM (SELECT column_name FROM (DESCRIBE admissions) WHERE column_type = 'DOUBLE') LEFT JOIN cells USING (column_name)
GROUP BY column_name
