-- Passes and failures under five groupings of the candidates.
WITH candidates AS (
    SELECT gt, kv, kt, if(isnan(COLUMNS('^(dh.|dt)$')), NULL, COLUMNS('^(dh.|dt)$')) FROM admissions
), filled AS (
    SELECT gt, kv, kt, coalesce(dt, 0) AS dt, coalesce(COLUMNS('^dh.$'), avg(COLUMNS('^dh.$')) OVER ()) FROM candidates
), decided AS (
    SELECT *, coalesce(CASE WHEN kt IN ('A', 'A1') THEN (2 * dh1 + dh2 + dh3) / 4
                            WHEN kt = 'B' THEN (dh1 + 2 * dh2 + dh3) / 4
                            ELSE (dh1 + dh2 + dh3) / 3 END >= 5, false) AS passes
    FROM filled
), levels AS (
    SELECT 'kt' AS breakdown, kt AS level, NULL AS second_level, passes FROM decided
    UNION ALL SELECT 'kv', kv, NULL, passes FROM decided
    UNION ALL SELECT 'gt', gt, NULL, passes FROM decided
    UNION ALL SELECT 'dt', trunc(dt)::BIGINT::VARCHAR, NULL, passes FROM decided
    UNION ALL SELECT 'kt_kv', kt, kv, passes FROM decided WHERE kv IS NOT NULL
)
SELECT breakdown, level, second_level, count(*) AS candidates, count(*) FILTER (passes) AS passed,
       count(*) FILTER (NOT passes) AS failed, avg(passes::INT) AS pass_rate
FROM levels
WHERE level IS NOT NULL
GROUP BY ALL
