-- The numbered union and intersection of both tables' candidate numbers.
WITH members AS (
    SELECT 'union' AS operation, stt FROM (SELECT stt FROM admissions UNION SELECT stt FROM exam_results)
    UNION ALL
    SELECT 'intersection', stt FROM (SELECT stt FROM admissions INTERSECT SELECT stt FROM exam_results)
)
SELECT *, row_number() OVER (PARTITION BY operation ORDER BY stt) - 1 AS place FROM members WHERE stt IS NOT NULL
