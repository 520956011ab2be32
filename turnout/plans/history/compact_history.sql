SELECT *, count(*) OVER appointment AS entry_count, count(DISTINCT row_hash) OVER appointment AS version_count,
    count(DISTINCT label) OVER appointment > 1 AS label_changed
FROM cleaned_history
WINDOW appointment AS (PARTITION BY appointment_id, CASE WHEN appointment_id IS NULL THEN entry_id END)
QUALIFY entry_id = max(entry_id) OVER appointment
