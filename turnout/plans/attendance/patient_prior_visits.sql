WITH firsts AS (
    SELECT *, $scheduled_at::DATE AS booked_on, $appointment_at::DATE AS visit_on
    FROM appointments
    WHERE appointment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY line_id) = 1
),
used AS (
    SELECT *, least(booked_on, visit_on) AS cutoff
    FROM firsts
    WHERE patient_id IS NOT NULL AND booked_on IS NOT NULL AND visit_on IS NOT NULL
),
visit_days AS (
    SELECT patient_id, visit_on, count(*) AS visits, count(*) FILTER (no_show = 'Yes') AS missed
    FROM used
    WHERE no_show IN ('Yes', 'No')
    GROUP BY patient_id, visit_on
)
SELECT appointment_id, coalesce(sum(visits), 0)::BIGINT AS prior_visits,
    coalesce(sum(missed), 0)::BIGINT AS prior_missed, (cutoff - max(d.visit_on))::INTEGER AS days_since_visit
FROM used u LEFT JOIN visit_days d ON d.patient_id = u.patient_id AND d.visit_on < cutoff
GROUP BY appointment_id, cutoff
