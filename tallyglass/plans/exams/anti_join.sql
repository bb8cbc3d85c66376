-- The results of candidates who never qualified.
SELECT result_no, stt, if(isnan(score), NULL, score) AS score, qualified
FROM exam_results r
WHERE NOT EXISTS (FROM exam_results q WHERE q.qualified = 'yes' AND q.stt IS NOT DISTINCT FROM r.stt)
