WITH sides AS (
    SELECT line_id, patient_id,
        CASE WHEN $patient_bucket >= 80 THEN 'test' ELSE 'train' END AS patient_split,
        CASE WHEN $appointment_bucket >= 80 THEN 'test' ELSE 'train' END AS appointment_split
    FROM appointments
)
SELECT line_id, patient_split, appointment_split,
    CASE WHEN appointment_split = 'test'
        THEN count(patient_id) FILTER (appointment_split = 'train') OVER (PARTITION BY patient_id)
        ELSE 0 END AS leaking_rows
FROM sides
