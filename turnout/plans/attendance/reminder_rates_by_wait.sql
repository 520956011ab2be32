WITH latest AS (
    FROM cleaned_history
    WHERE appointment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY entry_id DESC) = 1
)
SELECT ((wait_days::BIGINT + 6) // 7)::INTEGER AS wait_weeks,
    count(*) FILTER (sms_received = 1) AS reminded_count, count(*) FILTER (sms_received = 0) AS unreminded_count,
    avg(label) FILTER (sms_received = 1) AS reminded_rate, avg(label) FILTER (sms_received = 0) AS unreminded_rate
FROM latest
WHERE sms_received IN (0, 1) AND wait_days >= 0
GROUP BY wait_weeks
