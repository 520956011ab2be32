SELECT line_id, appointment_id, $features, label
FROM (SELECT *, $derived FROM appointments)
WHERE age BETWEEN 0 AND 115
QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY line_id) = 1
