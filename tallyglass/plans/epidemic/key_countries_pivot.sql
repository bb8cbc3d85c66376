-- The daily confirmed cases of the eight worst-hit countries, as cells.
WITH dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(report_date, '\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d')
                THEN try_strptime(report_date, ['%m/%d/%Y', '%Y-%m-%d'])::DATE END AS report_day
    FROM case_reports
), latest AS (
    FROM dated
    WHERE site_id IS NOT NULL AND report_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id, report_day ORDER BY received_at DESC, report_id DESC) = 1
), daily AS (
    SELECT report_day, string_split(country_region, ';')[1] AS country, sum(confirmed)::BIGINT AS confirmed
    FROM latest WHERE country <> '' AND latest.confirmed IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT country, (row_number() OVER (ORDER BY sum(confirmed) DESC, country))::INT AS column_no
    FROM daily GROUP BY country QUALIFY column_no <= 8
)
SELECT report_day, country, column_no, confirmed
FROM (SELECT DISTINCT report_day FROM daily JOIN ranked USING (country))
CROSS JOIN ranked
LEFT JOIN daily USING (report_day, country)
