-- The first and the last ten candidates.
WITH candidates AS (
    SELECT stt, if(isnan(COLUMNS('^.[1-6]$')), NULL, COLUMNS('^.[1-6]$')), gt, if(isnan(dt), NULL, dt) AS dt, kv,
           if(isnan(COLUMNS('^dh')), NULL, COLUMNS('^dh')), kt
    FROM admissions
)
(SELECT 'head' AS part, * FROM candidates ORDER BY stt LIMIT 10)
UNION ALL
(SELECT 'tail' AS part, * FROM candidates ORDER BY stt DESC LIMIT 10)
