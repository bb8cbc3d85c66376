-- Each candidate's last scored result, and the number of their first.
SELECT stt, result_no, score, attempts, qualified, min(result_no) OVER (PARTITION BY stt) AS first_result_no
FROM exam_results
WHERE stt IS NOT NULL AND NOT isnan(score)
QUALIFY result_no = max(result_no) OVER (PARTITION BY stt)
