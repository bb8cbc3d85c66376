-- Aggregates of each country's cases and deaths.
SELECT country_region, count(*) AS n_rows, count(confirmed) AS n, coalesce(sum(confirmed), 0)::BIGINT AS total,
       max(confirmed) AS highest, min(confirmed) AS lowest, avg(confirmed) AS mean,
       count(*) FILTER (deaths = 0) = 0 AS all_nonzero, count(*) FILTER (deaths <> 0) > 0 AS any_nonzero
FROM case_reports
WHERE country_region IS NOT NULL
GROUP BY country_region
