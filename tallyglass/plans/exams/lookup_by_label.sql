-- The results chosen by one label, by a list of labels and by a range of labels.
WITH results AS (
    SELECT result_no, row_label, candidate_name, if(isnan(score), NULL, score) AS score FROM exam_results
)
SELECT 'one' AS selector, * FROM results WHERE row_label = 'd'
UNION ALL SELECT 'list', * FROM results WHERE row_label IN ('a', 'b', 'f')
UNION ALL SELECT 'range', * FROM results
WHERE result_no >= (SELECT min(result_no) FROM results WHERE row_label = 'b')
  AND result_no <= (SELECT max(result_no) FROM results WHERE row_label = 'h')
