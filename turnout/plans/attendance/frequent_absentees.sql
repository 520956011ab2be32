WITH firsts AS (
    SELECT *, $appointment_at AS visit_at
    FROM appointments
    WHERE appointment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY line_id) = 1
),
visits AS (
    SELECT patient_id, no_show,
        row_number() OVER (PARTITION BY patient_id ORDER BY visit_at, appointment_id)
            - row_number() OVER (PARTITION BY patient_id, no_show ORDER BY visit_at, appointment_id) AS series
    FROM firsts
    WHERE patient_id IS NOT NULL AND visit_at IS NOT NULL AND no_show IN ('Yes', 'No')
),
patients AS (
    SELECT patient_id, sum(visits)::BIGINT AS appointment_count,
        (sum(visits) FILTER (no_show = 'Yes'))::BIGINT AS missed,
        max(visits) FILTER (no_show = 'Yes') AS longest_streak
    FROM (SELECT patient_id, no_show, count(*) AS visits FROM visits GROUP BY patient_id, no_show, series)
    GROUP BY patient_id
)
SELECT patient_id, (row_number() OVER (ORDER BY missed DESC, patient_id))::INTEGER AS patient_rank,
    appointment_count, missed, longest_streak
FROM patients
WHERE missed > 0
QUALIFY patient_rank <= 100
