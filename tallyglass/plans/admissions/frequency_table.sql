-- Counts, shares and running totals of six variables.
WITH cells AS (
    SELECT variable, text_value FROM admissions UNPIVOT (text_value FOR variable IN (gt, kv, kt))
    UNION ALL BY NAME
    SELECT variable, number_value FROM admissions UNPIVOT (number_value FOR variable IN (dt, t1, dh1))
    WHERE NOT isnan(number_value)
), counts AS (
    SELECT variable, text_value, number_value, count(*) AS n FROM cells GROUP BY ALL
)
SELECT variable, row_number() OVER ordered AS place, text_value, number_value, n,
       n / sum(n) OVER (PARTITION BY variable) AS share,
       (sum(n) OVER ordered)::BIGINT AS running_n, running_n / sum(n) OVER (PARTITION BY variable) AS running_share
FROM counts
WINDOW ordered AS (PARTITION BY variable ORDER BY text_value, number_value)
