-- Results joined to their candidates.
SELECT result_no, stt, if(isnan(score), NULL, score) AS score, attempts, gt, kv, kt, if(isnan(dh1), NULL, dh1) AS dh1
FROM exam_results JOIN admissions USING (stt)
