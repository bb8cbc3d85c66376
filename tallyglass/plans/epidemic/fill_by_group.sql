-- Counts filled with their country's median or mean.
WITH reports AS (
    SELECT DISTINCT * FROM case_reports
), countries AS (
    SELECT country_region, median(confirmed::DOUBLE) AS middle, avg(recovered) AS mean FROM reports GROUP BY ALL
)
SELECT report_id, country_region, coalesce(confirmed, middle) AS confirmed_filled,
       coalesce(recovered, mean) AS recovered_filled
FROM reports LEFT JOIN countries USING (country_region)
