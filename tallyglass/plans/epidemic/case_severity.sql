-- Every report with its day, country, region code and severity.
SELECT report_id,
       CASE WHEN regexp_full_match(report_date, '\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d')
            THEN try_strptime(report_date, ['%m/%d/%Y', '%Y-%m-%d'])::DATE END AS report_day,
       string_split(country_region, ';')[1] AS country,
       CASE string_split(country_region, ';')[2] WHEN 'Africa' THEN 'AF' WHEN 'Asia' THEN 'AS' WHEN 'Europe' THEN 'EU'
            WHEN 'South America' THEN 'SA' WHEN 'North America' THEN 'NA' END AS region_code,
       confirmed, recovered, deaths,
       CASE WHEN confirmed > 5000 THEN 'worst' WHEN confirmed > 3000 THEN 'medium'
            WHEN confirmed >= 0 THEN 'normal' END AS evaluation
FROM case_reports
