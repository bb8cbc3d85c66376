-- The passengers followed by the clinic's records.
WITH people AS (
    SELECT 'passengers' AS source, full_name, age, passenger_id, sex, fare FROM passengers
    UNION ALL BY NAME
    SELECT 'pulse_records' AS source, full_name, age, record_no, weight FROM pulse_records
)
SELECT row_number() OVER (ORDER BY source, passenger_id, record_no) - 1 AS row_no, source,
       row_number() OVER (PARTITION BY source ORDER BY passenger_id, record_no) - 1 AS source_row_no,
       full_name, if(isnan(age), NULL, age) AS age, passenger_id, sex, if(isnan(fare), NULL, fare) AS fare,
       record_no, weight
FROM people
