WITH hashes AS (
    SELECT export_no, $row_hash AS row_hash, count(*) AS row_count, min(line_id) AS first_line_id,
        dense_rank() OVER (ORDER BY export_no) AS run
    FROM export_rows
    GROUP BY export_no, row_hash
)
SELECT h.export_no, h.row_hash, max(e.export_no) AS last_seen_export, h.row_count, h.first_line_id
FROM hashes h JOIN hashes e ON e.row_hash = h.row_hash AND e.run < h.run
GROUP BY h.export_no, h.row_hash, h.row_count, h.first_line_id, h.run
HAVING max(e.run) < h.run - 1
