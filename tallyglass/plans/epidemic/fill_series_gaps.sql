-- Each site's recoveries, filled from neighbouring reports and then from wider means.
WITH dated AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(report_date, '\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d')
                THEN try_strptime(report_date, ['%m/%d/%Y', '%Y-%m-%d'])::DATE END AS report_day
    FROM case_reports
), choices AS (
    SELECT report_id, site_id, [
               recovered::DOUBLE,
               (lag(recovered) OVER series + lead(recovered) OVER series) / 2,
               (lag(recovered) OVER series + lag(recovered, 2) OVER series) / 2,
               (lead(recovered) OVER series + lead(recovered, 2) OVER series) / 2,
               avg(recovered) OVER (PARTITION BY site_id),
               if(country_region IS NULL, NULL, avg(recovered) OVER (PARTITION BY country_region)),
               avg(recovered) OVER (),
               0
           ] AS fills
    FROM dated
    WHERE site_id IS NOT NULL AND report_day IS NOT NULL
    WINDOW series AS (PARTITION BY site_id ORDER BY report_day, report_id)
), chosen AS (
    SELECT *, list_position(list_transform(fills, lambda x: x IS NOT NULL), true) AS choice FROM choices
)
SELECT report_id, site_id, coalesce(fills[1], fills[2], fills[5]) AS simple_fill, fills[choice] AS cascade_fill,
       ['given', 'around', 'before', 'after', 'site', 'country', 'overall', 'constant'][choice] AS source
FROM chosen
