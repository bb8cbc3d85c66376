-- The first ten reports, the last ten and the third quarter, in order of arrival.
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY received_at, report_id) - 1 AS row_no, count(*) OVER () AS n,
           report_id, site_id, report_date, confirmed
    FROM (SELECT DISTINCT * FROM case_reports)
)
SELECT 'head' AS selection, * EXCLUDE (n) FROM numbered WHERE row_no < 10
UNION ALL SELECT 'tail', * EXCLUDE (n) FROM numbered WHERE row_no >= n - 10
UNION ALL SELECT 'slice', * EXCLUDE (n) FROM numbered WHERE row_no >= n // 2 AND row_no < 3 * n // 4
