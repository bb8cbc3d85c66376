-- The candidates with the first maths mark filled and the equal-weight admission label.
WITH candidates AS (
    SELECT stt, if(isnan(COLUMNS('^.[1-6]$')), NULL, COLUMNS('^.[1-6]$')), gt, if(isnan(dt), NULL, dt) AS dt, kv,
           if(isnan(COLUMNS('^dh')), NULL, COLUMNS('^dh')), kt
    FROM admissions
)
SELECT * REPLACE (coalesce(t1, avg(t1) OVER ()) AS t1),
       CASE WHEN (dh1 + dh2 + dh3) / 3 >= 5 THEN 1 ELSE 0 END AS kqxt
FROM candidates
