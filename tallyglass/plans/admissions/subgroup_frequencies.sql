-- Counts and shares of a variable within five subgroups of the candidates.
WITH candidates AS (
    SELECT gt, kv, if(isnan(COLUMNS('^(dh.|dt)$')), NULL, COLUMNS('^(dh.|dt)$')) FROM admissions
), filled AS (
    SELECT gt, kv, coalesce(dt, 0) AS dt, coalesce(COLUMNS('^dh.$'), avg(COLUMNS('^dh.$')) OVER ()) FROM candidates
), members AS (
    SELECT 'male_dt' AS subgroup, NULL AS text_value, dt AS number_value FROM filled WHERE gt = 'M'
    UNION ALL SELECT 'strong_male_kv', kv, NULL FROM filled
        WHERE gt = 'M' AND dt = 0 AND dh1 >= 5 AND dh2 >= 4 AND dh3 >= 4 AND kv IS NOT NULL
    UNION ALL SELECT '2nt_dh1', NULL, dh1 FROM filled WHERE kv = '2NT' AND dh1 >= 5
    UNION ALL SELECT '2nt_dh2', NULL, dh2 FROM filled WHERE kv = '2NT' AND dh2 >= 5
    UNION ALL SELECT '2nt_dh3', NULL, dh3 FROM filled WHERE kv = '2NT' AND dh3 >= 5
)
SELECT subgroup, text_value, number_value, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY subgroup) AS share
FROM members
GROUP BY subgroup, text_value, number_value
