SELECT file_name, line_no, row_hash, appointment_id, $features, label
FROM (SELECT *, $derived FROM $csv_rows WHERE line_status = 'accepted')
WHERE age BETWEEN 0 AND 115
QUALIFY row_number() OVER (PARTITION BY file_name, appointment_id ORDER BY line_no) = 1
