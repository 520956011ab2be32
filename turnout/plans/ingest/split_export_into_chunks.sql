SELECT chunk_no, printf('chunk_%03d.csv', chunk_no) AS chunk_file, count(*) AS row_count,
    min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM (
    SELECT line_id, ((row_number() OVER (ORDER BY line_id) - 1) // 10000 + 1)::INTEGER AS chunk_no
    FROM appointments
)
GROUP BY chunk_no
