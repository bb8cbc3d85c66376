-- The first report received per site and date text.
SELECT site_id, report_date, report_id, country_region, confirmed, recovered, deaths,
       count(*) OVER (PARTITION BY site_id, report_date) AS n_rows
FROM case_reports
QUALIFY row_number() OVER (PARTITION BY site_id, report_date ORDER BY received_at, report_id) = 1
