-- High scores after more than two attempts, with derived columns.
SELECT result_no, candidate_name AS candidate, score, attempts, 'normal' AS entry_type,
       score * 0.02 AS deduction, score - deduction AS net_score, trunc(score)::INT AS whole_score,
       attempts::VARCHAR AS attempts_text, qualified = 'yes' AS is_qualified, is_qualified::INT AS qualified_flag
FROM exam_results
WHERE attempts > 2 AND NOT isnan(score) AND score BETWEEN 15 AND 20 AND qualified IN ('yes', 'no')
