-- Candidates and results side by side, by position.
WITH candidates AS (
    SELECT row_number() OVER (ORDER BY stt) - 1 AS row_no, stt, kt, if(isnan(dh1), NULL, dh1) AS dh1 FROM admissions
), results AS (
    SELECT row_number() OVER (ORDER BY result_no) - 1 AS row_no, result_no, candidate_name,
           if(isnan(score), NULL, score) AS score
    FROM exam_results
)
SELECT * FROM candidates FULL JOIN results USING (row_no)
