-- Frequency tables of the yearly averages on the four-point scale.
WITH candidates AS (
    SELECT if(isnan(COLUMNS('^.[126]$')), NULL, COLUMNS('^.[126]$')) FROM admissions
), filled AS (
    SELECT coalesce(COLUMNS(*), avg(COLUMNS(*)) OVER ()) FROM candidates
), averages AS (
    SELECT 'us_tbm1' AS variable, (2 * t1 + l1 + h1 + s1 + 2 * v1 + x1 + d1 + n1) / 10 AS average FROM filled
    UNION ALL SELECT 'us_tbm2', (2 * t2 + l2 + h2 + s2 + 2 * v2 + x2 + d2 + n2) / 10 FROM filled
    UNION ALL SELECT 'us_tbm3', (2 * t6 + l6 + h6 + s6 + 2 * v6 + x6 + d6 + n6) / 10 FROM filled
), counts AS (
    SELECT variable, round(average / 10 * 4, 2) AS number_value, count(*) AS n
    FROM averages WHERE average IS NOT NULL GROUP BY ALL
)
SELECT variable, row_number() OVER ordered AS place, number_value, n,
       n / sum(n) OVER (PARTITION BY variable) AS share,
       (sum(n) OVER ordered)::BIGINT AS running_n, running_n / sum(n) OVER (PARTITION BY variable) AS running_share
FROM counts
WINDOW ordered AS (PARTITION BY variable ORDER BY number_value)
