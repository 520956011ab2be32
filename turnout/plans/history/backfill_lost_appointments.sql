SELECT line_id, row_hash, appointment_id, $features, label
FROM (SELECT *, $derived FROM appointments)
    SEMI JOIN hash_store USING (row_hash)
    ANTI JOIN cleaned_history USING (appointment_id)
WHERE appointment_id IS NOT NULL AND age BETWEEN 0 AND 115
QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY line_id) = 1
