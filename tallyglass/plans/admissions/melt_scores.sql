-- One row per candidate and school mark.
SELECT stt, gt, kt, variable, variable[1] AS subject, variable[2]::INT AS term, if(isnan(cell), NULL, cell) AS score
FROM admissions UNPIVOT INCLUDE NULLS (cell FOR variable IN (COLUMNS('^.[1-6]$')))
