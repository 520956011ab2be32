WITH firsts AS (
    SELECT *, date_trunc('month', $appointment_at)::DATE AS month_start
    FROM appointments
    WHERE appointment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY line_id) = 1
)
SELECT lower(trim(coalesce(neighbourhood, ''), ' ')) AS area_name, month_start, count(*) AS appointment_count,
    count(DISTINCT patient_id) AS patient_count, count(*) FILTER (no_show = 'Yes') AS missed,
    missed / appointment_count AS missed_rate
FROM firsts
WHERE month_start IS NOT NULL AND no_show IN ('Yes', 'No')
GROUP BY area_name, month_start
