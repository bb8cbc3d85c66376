-- Filled scores, yearly averages, grades and the admission decision of every candidate.
WITH candidates AS (
    SELECT stt, gt, kv, kt, if(isnan(COLUMNS('[1-6]$|dt')), NULL, COLUMNS('[1-6]$|dt')) FROM admissions
), filled AS (
    SELECT stt, coalesce(COLUMNS('^.[1-6]$'), avg(COLUMNS('^.[1-6]$')) OVER ()), gt, coalesce(dt, 0) AS dt, kv,
           coalesce(COLUMNS('^dh'), avg(COLUMNS('^dh')) OVER ()), kt
    FROM candidates
), averaged AS (
    SELECT *,
           (2 * t1 + l1 + h1 + s1 + 2 * v1 + x1 + d1 + n1) / 10 AS tbm1,
           (2 * t2 + l2 + h2 + s2 + 2 * v2 + x2 + d2 + n2) / 10 AS tbm2,
           (2 * t6 + l6 + h6 + s6 + 2 * v6 + x6 + d6 + n6) / 10 AS tbm3,
           CASE WHEN kt IN ('A', 'A1') THEN (2 * dh1 + dh2 + dh3) / 4
                WHEN kt = 'B' THEN (dh1 + 2 * dh2 + dh3) / 4
                ELSE (dh1 + dh2 + dh3) / 3 END AS exam_mean
    FROM filled
)
SELECT * EXCLUDE (exam_mean),
       CASE WHEN tbm1 < 5 THEN 'Y' WHEN tbm1 < 6.5 THEN 'TB' WHEN tbm1 < 8 THEN 'K' WHEN tbm1 < 9 THEN 'G'
            WHEN tbm1 >= 9 THEN 'XS' END AS xl1,
       CASE WHEN tbm2 < 5 THEN 'Y' WHEN tbm2 < 6.5 THEN 'TB' WHEN tbm2 < 8 THEN 'K' WHEN tbm2 < 9 THEN 'G'
            WHEN tbm2 >= 9 THEN 'XS' END AS xl2,
       CASE WHEN tbm3 < 5 THEN 'Y' WHEN tbm3 < 6.5 THEN 'TB' WHEN tbm3 < 8 THEN 'K' WHEN tbm3 < 9 THEN 'G'
            WHEN tbm3 >= 9 THEN 'XS' END AS xl3,
       tbm1 / 10 * 4 AS us_tbm1, tbm2 / 10 * 4 AS us_tbm2, tbm3 / 10 * 4 AS us_tbm3,
       CASE WHEN exam_mean >= 5 THEN 1 ELSE 0 END AS kqxt
FROM averaged
