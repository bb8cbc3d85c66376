-- What an export and import must give back: the table itself, with NaN as null.
SELECT * REPLACE (if(isnan(score), NULL, score) AS score) FROM exam_results
