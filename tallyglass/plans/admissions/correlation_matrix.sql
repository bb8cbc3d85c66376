-- Covariance and correlation of every ordered pair of scores, on the pair's complete rows.
WITH cells AS (
    SELECT stt, score, x FROM admissions UNPIVOT (x FOR score IN (COLUMNS('^.+[1-6]$'))) WHERE NOT isnan(x)
), scores AS (
    SELECT column_name FROM (DESCRIBE admissions) WHERE regexp_matches(column_name, '[1-6]$')
), measured AS (
    SELECT a.score AS column_a, b.score AS column_b, count(*) AS n, covar_samp(a.x, b.x) AS covariance,
           if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
    FROM cells a JOIN cells b USING (stt)
    GROUP BY ALL
)
SELECT column_a, column_b, coalesce(n, 0) AS n, covariance, correlation
FROM scores a(column_a) CROSS JOIN scores b(column_b) LEFT JOIN measured USING (column_a, column_b)
