-- The results without a score.
SELECT * EXCLUDE (score) FROM exam_results WHERE coalesce(isnan(score), true)
