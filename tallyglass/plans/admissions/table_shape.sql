-- The numbers of rows and columns.
SELECT count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE admissions))::INT AS n_columns FROM admissions
