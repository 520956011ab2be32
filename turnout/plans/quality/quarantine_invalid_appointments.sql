SELECT line_id, reason, file_name, appointment_id
FROM (
    SELECT *, unnest([
        CASE WHEN appointment_id IS NULL THEN 'missing_id' END,
        CASE WHEN age IS NULL OR age NOT BETWEEN 0 AND 115 THEN 'bad_age' END,
        CASE WHEN $scheduled_at IS NULL THEN 'bad_scheduled_day' END,
        CASE WHEN $appointment_at IS NULL THEN 'bad_appointment_day' END,
        CASE WHEN list_count([scholarship, hipertension, diabetes, alcoholism, handcap, sms_received]) < 6
            THEN 'missing_flag' END,
        CASE WHEN gender IS NULL OR gender NOT IN ('F', 'M') THEN 'unknown_gender' END,
        CASE WHEN no_show IS NULL OR no_show NOT IN ('Yes', 'No') THEN 'unknown_outcome' END
    ]) AS reason
    FROM appointments
)
WHERE reason IS NOT NULL
