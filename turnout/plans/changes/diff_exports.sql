WITH firsts AS (
    FROM export_rows
    WHERE appointment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY export_no, appointment_id ORDER BY line_id) = 1
),
steps AS (
    SELECT export_no AS later, lag(export_no) OVER (ORDER BY export_no) AS earlier
    FROM export_rows
    GROUP BY export_no
    QUALIFY earlier IS NOT NULL
),
a AS (FROM steps JOIN firsts ON export_no = earlier),
b AS (FROM steps JOIN firsts ON export_no = later)
SELECT later AS export_no, appointment_id,
    CASE WHEN a.line_id IS NULL THEN 'inserted' WHEN b.line_id IS NULL THEN 'deleted' ELSE 'updated' END
        AS change_type,
    CASE WHEN change_type = 'updated' THEN concat_ws(',', $changed_fields) END AS changed_fields
FROM a FULL JOIN b USING (later, appointment_id)
WHERE changed_fields IS DISTINCT FROM ''
