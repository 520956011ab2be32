WITH records AS (
    FROM $csv_records WHERE ends_with(file_name, '.csv') AND line_text <> '' AND fields IS NOT NULL
),
cells AS (
    SELECT r.file_name, r.line_no, generate_subscripts(h.fields, 1)::INTEGER AS column_no,
        unnest(h.fields) AS column_name, unnest(r.fields) AS field
    FROM records r JOIN records h ON h.file_name = r.file_name AND h.line_no = 1
    WHERE len(r.fields) = len(h.fields)
),
typed AS (
    SELECT file_name, column_no, column_name, count(value) AS value_count,
        CASE WHEN count(value) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
            WHEN count($value_at) = count(value) THEN 'timestamp'
            ELSE 'string' END AS inferred_type
    FROM (SELECT *, CASE WHEN line_no > 1 THEN nullif(field, '') END AS value FROM cells)
    GROUP BY file_name, column_no, column_name
),
usual AS (
    SELECT column_name, inferred_type AS usual_type
    FROM typed
    GROUP BY column_name, inferred_type
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, inferred_type) = 1
)
SELECT typed.*, inferred_type <> usual_type AS differs FROM typed JOIN usual USING (column_name)
