WITH chunked AS (
    SELECT * REPLACE (printf('chunk_%03d.csv', (row_number() OVER (ORDER BY line_id) - 1) // 10000 + 1) AS file_name),
        $derived
    FROM appointments
)
SELECT file_name, row_hash, appointment_id, $features, label
FROM chunked ANTI JOIN hash_store USING (row_hash)
WHERE age BETWEEN 0 AND 115
QUALIFY row_number() OVER (PARTITION BY file_name, appointment_id ORDER BY line_id) = 1
