SELECT line_id, file_name, row_hash, appointment_id, $features, label
FROM (SELECT *, $derived FROM appointments) ANTI JOIN hash_store USING (row_hash)
WHERE age BETWEEN 0 AND 115
QUALIFY row_number() OVER (PARTITION BY file_name, appointment_id ORDER BY line_id) = 1
