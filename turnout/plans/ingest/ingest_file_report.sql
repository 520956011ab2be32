WITH marked AS (
    SELECT *, $row_hash NOT IN (SELECT row_hash FROM hash_store) AS is_new,
        coalesce(age BETWEEN 0 AND 115, false) AS has_valid_age
    FROM appointments
),
counts AS (
    SELECT file_name, count(*) AS raw_rows, count(*) FILTER (is_new) AS new_rows,
        count(*) FILTER (is_new AND NOT has_valid_age) AS bad_age_rows,
        count(DISTINCT [appointment_id]) FILTER (is_new AND has_valid_age) AS kept_rows
    FROM marked
    GROUP BY file_name
)
SELECT file_name, raw_rows, new_rows, bad_age_rows, new_rows - bad_age_rows - kept_rows AS duplicate_rows,
    kept_rows, new_rows = 0 AS skipped
FROM counts
