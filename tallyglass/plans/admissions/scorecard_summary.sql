-- Candidates, passes and the mean four-point average by exam block and final-year grade.
WITH candidates AS (
    SELECT kt, if(isnan(COLUMNS('^(.6|dh.)$')), NULL, COLUMNS('^(.6|dh.)$')) FROM admissions
), filled AS (
    SELECT kt, coalesce(COLUMNS('^(.6|dh.)$'), avg(COLUMNS('^(.6|dh.)$')) OVER ()) FROM candidates
), averaged AS (
    SELECT kt, (2 * t6 + l6 + h6 + s6 + 2 * v6 + x6 + d6 + n6) / 10 AS tbm3,
           CASE WHEN kt IN ('A', 'A1') THEN (2 * dh1 + dh2 + dh3) / 4
                WHEN kt = 'B' THEN (dh1 + 2 * dh2 + dh3) / 4
                ELSE (dh1 + dh2 + dh3) / 3 END AS exam_mean
    FROM filled
)
SELECT kt,
       CASE WHEN tbm3 < 5 THEN 'Y' WHEN tbm3 < 6.5 THEN 'TB' WHEN tbm3 < 8 THEN 'K' WHEN tbm3 < 9 THEN 'G'
            WHEN tbm3 >= 9 THEN 'XS' END AS xl3,
       count(*) AS candidates, count(*) FILTER (exam_mean >= 5) AS passed, avg(tbm3 / 10 * 4) AS mean_us_tbm3
FROM averaged
WHERE kt IS NOT NULL AND tbm3 IS NOT NULL
GROUP BY ALL
