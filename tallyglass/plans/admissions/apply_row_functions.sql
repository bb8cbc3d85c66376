-- Each candidate's exam grade, exam mean and attainment class.
WITH candidates AS (
    SELECT stt, if(isnan(COLUMNS('^(t1|dh.)$')), NULL, COLUMNS('^(t1|dh.)$')) FROM admissions
)
SELECT stt,
       CASE WHEN dh1 < 5 THEN 'Y' WHEN dh1 < 6.5 THEN 'TB' WHEN dh1 < 8 THEN 'K' WHEN dh1 < 9 THEN 'G'
            WHEN dh1 >= 9 THEN 'XS' END AS dh1_band,
       (dh1 + dh2 + dh3) / 3 AS exam_mean,
       CASE WHEN t1 >= 8 THEN 3 WHEN t1 >= 7 THEN 2 WHEN t1 >= 5 THEN 1 WHEN t1 >= 0 THEN 0 END AS t1_class_no,
       ['k', 'tb', 'k', 'g'][t1_class_no + 1] AS t1_class
FROM candidates
