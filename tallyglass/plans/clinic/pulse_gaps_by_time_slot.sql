-- The share of empty cells in each reading column, among those that apply.
SELECT name[1] AS sex, name[2:3] || '-' || name[4:5] AS time_slot, count(*) AS readings,
       avg((coalesce(cell, '') = '')::INT) AS empty_share
FROM pulse_records UNPIVOT INCLUDE NULLS (cell FOR name IN (m0006, m0612, m1218, f0006, f0612, f1218))
WHERE cell IS DISTINCT FROM '-'
GROUP BY name
