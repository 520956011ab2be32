WITH lines AS (
    SELECT * REPLACE (if(file_status = 'bad_header', file_status, line_status) AS line_status) FROM $csv_rows
)
SELECT file_name, line_no, 'ingested' AS line_status, NULL::VARCHAR AS line_text, row_hash, appointment_id,
    $features, label
FROM (SELECT *, $derived FROM lines WHERE line_status = 'accepted')
WHERE age BETWEEN 0 AND 115
QUALIFY row_number() OVER (PARTITION BY file_name, appointment_id ORDER BY line_no) = 1
UNION ALL BY NAME
SELECT file_name, line_no, line_status, line_text
FROM lines
WHERE line_status IN ('bad_header', 'malformed', 'bad_number')
