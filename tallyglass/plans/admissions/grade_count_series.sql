-- Female candidates per school year and grade, zeros included.
WITH candidates AS (
    SELECT gt, if(isnan(COLUMNS('^.[126]$')), NULL, COLUMNS('^.[126]$')) FROM admissions
), filled AS (
    SELECT gt, coalesce(COLUMNS('^.[126]$'), avg(COLUMNS('^.[126]$')) OVER ()) FROM candidates
), averages AS (
    SELECT gt, 'xl1' AS series, (2 * t1 + l1 + h1 + s1 + 2 * v1 + x1 + d1 + n1) / 10 AS average FROM filled
    UNION ALL SELECT gt, 'xl2', (2 * t2 + l2 + h2 + s2 + 2 * v2 + x2 + d2 + n2) / 10 FROM filled
    UNION ALL SELECT gt, 'xl3', (2 * t6 + l6 + h6 + s6 + 2 * v6 + x6 + d6 + n6) / 10 FROM filled
), graded AS (
    SELECT series,
       CASE WHEN average < 5 THEN 'Y' WHEN average < 6.5 THEN 'TB' WHEN average < 8 THEN 'K' WHEN average < 9 THEN 'G'
            WHEN average >= 9 THEN 'XS' END AS band
    FROM averages WHERE gt = 'F'
)
SELECT s.series, b.band, b.band_no, (SELECT count(*) FROM graded g WHERE g.series = s.series AND g.band = b.band) AS n
FROM (VALUES ('xl1'), ('xl2'), ('xl3')) s(series),
     (VALUES ('Y', 0), ('TB', 1), ('K', 2), ('G', 3), ('XS', 4)) b(band, band_no)
