SELECT file_name, file_status, count(*) AS line_count,
    count(*) FILTER (line_status = 'empty') AS empty_lines,
    count(*) FILTER (line_status = 'malformed') AS malformed_lines,
    count(*) FILTER (line_status = 'bad_number') AS bad_number_lines,
    count(*) FILTER (line_status = 'accepted') AS accepted_lines
FROM $csv_rows
GROUP BY file_name, file_status
