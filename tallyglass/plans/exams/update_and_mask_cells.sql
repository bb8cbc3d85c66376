-- The results after two corrections, graded and masked.
WITH updated AS (
    SELECT result_no, row_label, if(row_label = 'd', 19, if(isnan(score), NULL, score)) AS score,
           if(row_label IN ('a', 'b', 'f'), 0, attempts) AS attempts
    FROM exam_results
)
SELECT *, if(score > 15, 'good', 'normal') AS grade,
       if(score < 11, score, NULL) AS masked_score, if(attempts < 11, attempts, NULL) AS masked_attempts
FROM updated
