-- Each candidate's place under three orderings.
WITH candidates AS (
    SELECT stt, gt, if(isnan(COLUMNS('^dh[12]$')), NULL, COLUMNS('^dh[12]$')) FROM admissions
)
SELECT *,
       row_number() OVER (ORDER BY dh1 NULLS LAST, stt) - 1 AS dh1_position,
       row_number() OVER (ORDER BY gt NULLS LAST, dh2 NULLS LAST, stt) - 1 AS gt_dh2_position,
       row_number() OVER (PARTITION BY gt ORDER BY dh2 NULLS LAST, stt) - 1 AS position_in_gt
FROM candidates
