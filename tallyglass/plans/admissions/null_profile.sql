-- Shape, gaps and distinct counts of every column.
WITH texts AS (
    SELECT stt::VARCHAR AS stt, gt, kv, kt, (if(isnan(COLUMNS('[1-6]$|dt')), NULL, COLUMNS('[1-6]$|dt')) + 0.0)::VARCHAR
    FROM admissions
), cells AS (
    FROM texts UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
), layout AS (
    SELECT column_name, (row_number() OVER () - 1)::INT AS column_no, (count(*) OVER ())::INT AS n_columns,
           if(column_type = 'VARCHAR', 'categorical', 'numeric') AS kind, (SELECT count(*) FROM admissions) AS n_rows
    FROM (DESCRIBE admissions)
)
SELECT column_name, column_no, kind, n_rows, n_columns, n_rows - count(cell) AS n_missing,
       (n_rows - count(cell)) / nullif(n_rows, 0) AS missing_rate, count(DISTINCT cell) AS n_distinct
FROM layout LEFT JOIN cells USING (column_name)
GROUP BY column_name, column_no, kind, n_rows, n_columns
