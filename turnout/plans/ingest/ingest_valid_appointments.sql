SELECT line_id, file_name, row_hash, appointment_id, $features, label
FROM (SELECT *, $derived FROM appointments) ANTI JOIN hash_store USING (row_hash)
WHERE appointment_id IS NOT NULL AND age BETWEEN 0 AND 115 AND $has_features
    AND gender IN ('F', 'M') AND no_show IN ('Yes', 'No')
QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY line_id) = 1
