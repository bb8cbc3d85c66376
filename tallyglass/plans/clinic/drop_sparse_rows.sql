-- The records that each of four rules on gaps keeps.
WITH details AS (
    SELECT record_no, patient_id, full_name, if(isnan(age), NULL, age) AS age, weight FROM pulse_records
), counted AS (
    SELECT *, (patient_id IS NOT NULL)::INT + (full_name IS NOT NULL)::INT
              + (age IS NOT NULL)::INT + (weight IS NOT NULL)::INT AS n_present
    FROM details
)
SELECT 'any' AS rule, * FROM counted WHERE n_present = 4
UNION ALL SELECT 'all', * FROM counted WHERE n_present > 0
UNION ALL SELECT 'subset', * FROM counted WHERE age IS NOT NULL AND weight IS NOT NULL
UNION ALL SELECT 'threshold', * FROM counted WHERE n_present >= 3
