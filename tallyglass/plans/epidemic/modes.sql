-- Each country's most frequent case counts.
WITH most_frequent AS (
    SELECT country_region, confirmed, count(DISTINCT report_id) AS n
    FROM case_reports
    WHERE country_region IS NOT NULL AND confirmed IS NOT NULL
    GROUP BY country_region, confirmed
    QUALIFY n = max(n) OVER (PARTITION BY country_region)
)
SELECT *, count(*) OVER country AS n_modes, confirmed = min(confirmed) OVER country AS is_smallest
FROM most_frequent
WINDOW country AS (PARTITION BY country_region)
