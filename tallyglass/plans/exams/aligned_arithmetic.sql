-- Entrance and exam scores lined up by candidate, with the four operations.
SELECT stt, result_no, if(isnan(dh1), NULL, dh1) AS a, if(isnan(score), NULL, score) AS b,
       a + b AS total, a - b AS difference, a * b AS product, a / nullif(b, 0) AS quotient
FROM exam_results FULL JOIN admissions USING (stt)
