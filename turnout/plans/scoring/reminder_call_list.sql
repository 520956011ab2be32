WITH firsts AS (
    SELECT *, $derived, $appointment_at::DATE AS appointment_date
    FROM appointments
    WHERE appointment_id IS NOT NULL AND age BETWEEN 0 AND 115
    QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY line_id) = 1
),
candidates AS (SELECT *, 1 AS intercept FROM firsts WHERE no_show IS NULL AND $has_features),
margins AS (
    SELECT appointment_id, appointment_date, patient_id,
        sum(coefficient * value / nullif(train_std, 0) ORDER BY term) AS margin
    FROM candidates UNPIVOT (value FOR term IN ($features, intercept)) JOIN saved_weights USING (term)
    GROUP BY appointment_id, appointment_date, patient_id
)
SELECT appointment_id, appointment_date,
    row_number() OVER (PARTITION BY appointment_date ORDER BY margin DESC, appointment_id) AS call_rank,
    patient_id, 1 / (1 + exp(-margin)) AS probability
FROM margins
QUALIFY call_rank <= ceil(count(*) OVER (PARTITION BY appointment_date) / 10)
