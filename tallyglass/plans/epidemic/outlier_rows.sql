-- The reports beyond their country's fences or sigma limits.
WITH reports AS (
    SELECT DISTINCT report_id, country_region, confirmed FROM case_reports WHERE confirmed IS NOT NULL
), countries AS (
    SELECT country_region, avg(confirmed) AS mean, stddev_samp(confirmed) AS std,
           quantile_cont(confirmed::DOUBLE, 0.25) AS q1, quantile_cont(confirmed::DOUBLE, 0.75) AS q3
    FROM reports GROUP BY ALL
)
SELECT report_id, country_region, confirmed, (confirmed - mean) / nullif(std, 0) AS z,
       confirmed < q1 - 1.5 * (q3 - q1) OR confirmed > q3 + 1.5 * (q3 - q1) AS beyond_fence,
       coalesce(abs(z) > 2 + 1e-9, false) AS beyond_2_sigma, coalesce(abs(z) > 3 + 1e-9, false) AS beyond_3_sigma
FROM reports JOIN countries USING (country_region)
WHERE beyond_fence OR beyond_2_sigma OR beyond_3_sigma
