SELECT appointment_id, export_no, line_id, appointment_day, age, sms_received, no_show
FROM export_rows
WHERE appointment_id IS NOT NULL AND age BETWEEN 0 AND 115
QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY export_no DESC, line_id) = 1
