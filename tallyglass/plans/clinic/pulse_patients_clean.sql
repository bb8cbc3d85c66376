-- One clean record per person, with age and weight filled.
WITH parsed AS (
    SELECT record_no, patient_id, regexp_extract_all(full_name, '[^\s\v\pZ\x{85}]+') AS words,
           if(isnan(age), NULL, age) AS age, [m0006, m0612, m1218, f0006, f0612, f1218] AS cells,
           CASE regexp_extract(weight, '^[0-9]+(?:\.[0-9]+)?(kgs|lbs)$', 1)
               WHEN 'kgs' THEN weight[:-4]::DOUBLE WHEN 'lbs' THEN trunc(weight[:-4]::DOUBLE / 2.205) END AS weight_kg,
           coalesce(m0006 = '-' AND m0612 = '-' AND m1218 = '-', false) AS no_m,
           coalesce(f0006 = '-' AND f0612 = '-' AND f1218 = '-', false) AS no_f
    FROM pulse_records
), kept AS (
    SELECT *, CASE WHEN no_f AND NOT no_m THEN 'm' WHEN no_m AND NOT no_f THEN 'f' END AS sex
    FROM parsed
    WHERE age IS NOT NULL OR weight_kg IS NOT NULL
    QUALIFY record_no = min(record_no) OVER (PARTITION BY words[1], words[2], age, weight_kg)
), cleaned AS (
    SELECT record_no, patient_id, regexp_replace(words[1], '[^[:ascii:]]', '', 'g') AS first_name,
           words[2] AS last_name, sex, cells, coalesce(age, avg(age) OVER ()) AS age,
           coalesce(weight_kg, if(sex IS NULL, NULL, avg(weight_kg) OVER (PARTITION BY sex))) AS weight_kg
    FROM kept
)
SELECT record_no, patient_id, first_name, last_name, sex, age, weight_kg FROM cleaned
