SELECT $appointment_at::DATE AS appointment_date, count(*) AS row_count,
    count(*) FILTER (no_show = 'Yes') AS missed, count(*) FILTER (no_show = 'No') AS attended,
    row_count - missed - attended AS undecided, missed / nullif(missed + attended, 0) AS missed_rate
FROM appointments
WHERE age BETWEEN 0 AND 115 AND appointment_date IS NOT NULL
GROUP BY appointment_date
