SELECT appointment_id, count(*) AS row_count, count(DISTINCT file_name) AS file_count,
    count(DISTINCT row($fields)) AS version_count, min(line_id) AS first_line_id,
    count(DISTINCT no_show) FILTER (no_show IN ('Yes', 'No')) = 2 AS outcome_conflict
FROM appointments
WHERE appointment_id IS NOT NULL
GROUP BY appointment_id
HAVING count(*) > 1
