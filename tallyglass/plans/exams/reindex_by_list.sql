-- The admission records in the order in which the results name them.
SELECT row_number() OVER (ORDER BY result_no) - 1 AS list_no, r.stt, a.stt IS NOT NULL AS is_found, kt,
       if(isnan(COLUMNS('^dh.$')), NULL, COLUMNS('^dh.$'))
FROM exam_results r LEFT JOIN admissions a ON a.stt = r.stt
