SELECT $row_hash AS row_hash, count(DISTINCT row($fields)) AS variant_count, count(*) AS row_count,
    min(line_id) AS first_line_id
FROM export_rows
GROUP BY row_hash
HAVING variant_count > 1
