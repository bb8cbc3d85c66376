-- Each column's missing rate in 100 bands of the records.
WITH gaps AS (
    SELECT record_no, (100 * (row_number() OVER (ORDER BY record_no) - 1) // count(*) OVER ())::INT AS band,
           COLUMNS(* EXCLUDE (record_no, age)) IS NULL, coalesce(isnan(age), true) AS age
    FROM pulse_records
)
SELECT band, column_name, min(record_no) AS first_record_no, count(*) AS n_rows, count(*) FILTER (is_gap) AS n_missing,
       avg(is_gap::INT) AS missing_rate
FROM gaps UNPIVOT (is_gap FOR column_name IN (COLUMNS(* EXCLUDE (record_no, band))))
GROUP BY ALL
