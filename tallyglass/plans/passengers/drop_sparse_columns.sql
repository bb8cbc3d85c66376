-- Which columns each of three rules on gaps keeps.
WITH counts AS (
    FROM (SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE (age, fare))),
                 count(if(isnan(COLUMNS('^(age|fare)$')), NULL, COLUMNS('^(age|fare)$')))
          FROM passengers)
    UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
), verdicts AS (
    SELECT *, CASE rule WHEN 'any' THEN n_present = n_rows WHEN 'all' THEN n_present > 0
                        ELSE 5 * n_present >= 4 * n_rows END AS is_kept
    FROM counts
    JOIN (SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE passengers)) USING (column_name)
    CROSS JOIN (VALUES ('any'), ('all'), ('threshold')) rules(rule)
)
SELECT rule, column_name, n_rows, n_present, is_kept,
       if(is_kept, row_number() OVER (PARTITION BY rule, is_kept ORDER BY place) - 1, NULL)::INT AS kept_no
FROM verdicts
