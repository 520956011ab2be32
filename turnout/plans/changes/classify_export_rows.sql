SELECT line_id, appointment_id,
    CASE WHEN $row_hash IN (SELECT row_hash FROM hash_store) THEN 'unchanged'
        WHEN appointment_id IN (SELECT appointment_id FROM cleaned_history) THEN 'modified'
        ELSE 'new' END AS row_status
FROM appointments
