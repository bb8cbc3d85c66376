-- Worldwide totals of each site's latest report per day, and the rise since the day before.
WITH dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(report_date, '\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d')
                THEN try_strptime(report_date, ['%m/%d/%Y', '%Y-%m-%d'])::DATE END AS report_day
    FROM case_reports
), latest AS (
    FROM dated
    WHERE site_id IS NOT NULL AND report_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id, report_day ORDER BY received_at DESC, report_id DESC) = 1
), days AS (
    SELECT report_day, count(*) AS n_sites, coalesce(sum(COLUMNS('confirmed|recovered|deaths')), 0)::BIGINT
    FROM latest GROUP BY report_day
)
SELECT today.*, 100 * (today.confirmed - earlier.confirmed) / nullif(earlier.confirmed, 0) AS increase_rate
FROM days today LEFT JOIN days earlier ON earlier.report_day = today.report_day - 1
