WITH runs AS (SELECT export_no, rank() OVER (ORDER BY export_no) AS run FROM export_rows GROUP BY export_no),
firsts AS (
    FROM export_rows JOIN runs USING (export_no)
    WHERE appointment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY export_no, appointment_id ORDER BY line_id) = 1
),
spans AS (
    SELECT $fields, min(export_no) AS valid_from, max(run) AS last_run, arg_min(line_id, run) AS line_id
    FROM (SELECT *, run - row_number() OVER (PARTITION BY $fields ORDER BY run) AS series FROM firsts)
    GROUP BY $fields, series
)
SELECT appointment_id,
    (row_number() OVER (PARTITION BY appointment_id ORDER BY valid_from))::INTEGER AS version_no,
    valid_from, export_no AS valid_to, line_id, appointment_day, sms_received, no_show
FROM spans LEFT JOIN runs ON run = last_run + 1
