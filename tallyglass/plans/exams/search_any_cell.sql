-- The results with a cell that matches each pattern, and which cells do.
WITH cells AS (
    SELECT result_no, row_label, candidate_name, unnest(range(7)) AS place,
           unnest(['result_no', 'row_label', 'stt', 'candidate_name', 'score', 'attempts', 'qualified']) AS name,
           unnest([result_no::VARCHAR, row_label, stt::VARCHAR, candidate_name,
                   if(isnan(score), NULL, score)::VARCHAR, attempts::VARCHAR, qualified]) AS cell
    FROM exam_results
)
SELECT pattern, result_no, row_label, candidate_name, string_agg(name, ',' ORDER BY place) AS matched_columns
FROM cells JOIN (VALUES ('a'), ('7[05]')) searches(pattern) ON regexp_matches(cell, pattern)
GROUP BY ALL
