WITH target AS (
    SELECT appointment_id, $features, label, row_hash
    FROM cleaned_history
    WHERE appointment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY entry_id DESC) = 1
),
changes AS (
    SELECT appointment_id, $features, label, row_hash
    FROM (SELECT *, $derived FROM appointments) ANTI JOIN hash_store USING (row_hash)
    WHERE appointment_id IS NOT NULL AND age BETWEEN 0 AND 115
    QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY line_id) = 1
)
SELECT *, 'kept' AS merge_action FROM target ANTI JOIN changes USING (appointment_id)
UNION ALL
SELECT *, 'updated' FROM changes SEMI JOIN target USING (appointment_id)
UNION ALL
SELECT *, 'inserted' FROM changes ANTI JOIN target USING (appointment_id)
