SELECT file_name, line_no, $fields FROM $csv_rows WHERE line_status = 'accepted'
