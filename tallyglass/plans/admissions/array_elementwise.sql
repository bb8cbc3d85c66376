-- Element-wise results on each candidate's marks of the first and the last term.
WITH elements AS (
    SELECT stt, unnest(range(8)) AS i,
           unnest([t1, l1, h1, s1, v1, x1, d1, n1]) AS a, unnest([t6, l6, h6, s6, v6, x6, d6, n6]) AS b
    FROM (SELECT stt, if(isnan(COLUMNS('^.[16]$')), NULL, COLUMNS('^.[16]$')) FROM admissions)
)
SELECT stt,
       list(a + 2 ORDER BY i) AS plus_two,
       list(a * b ORDER BY i) AS product,
       list(sqrt(if(a >= 0, a, NULL)) ORDER BY i) AS root,
       list(coalesce(a > b, false) ORDER BY i) AS is_greater,
       list(coalesce(a >= b, false) ORDER BY i) AS is_greater_equal,
       list(coalesce(a < b, false) ORDER BY i) AS is_less,
       list(coalesce(a <= b, false) ORDER BY i) AS is_less_equal,
       list(if(a > b, a, b) ORDER BY i) AS chosen,
       list(if(a BETWEEN 9 AND 15, -a, a) ORDER BY i) AS negated,
       list(if(i IN (0, 7), a, 0) ORDER BY i) AS ends_only,
       if(count(a * b) = 8, sum(a * b), NULL) AS dot
FROM elements
GROUP BY stt
