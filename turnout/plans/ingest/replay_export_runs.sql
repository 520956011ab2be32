WITH runs AS (SELECT *, $derived, dense_rank() OVER (ORDER BY export_no) AS run FROM export_rows)
SELECT line_id, export_no, row_hash, appointment_id, $features, label
FROM runs r
WHERE age BETWEEN 0 AND 115
    AND NOT EXISTS (FROM runs e WHERE e.row_hash = r.row_hash AND e.run = r.run - 1)
QUALIFY row_number() OVER (PARTITION BY export_no, file_name, appointment_id ORDER BY line_id) = 1
