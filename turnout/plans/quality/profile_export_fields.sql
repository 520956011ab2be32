WITH wide AS (
    SELECT {
        row_count: count(*),
        null_count: count(*) - count(COLUMNS(*)),
        distinct_count: count(DISTINCT COLUMNS(*)),
        min_value: min(COLUMNS(*))::VARCHAR,
        max_value: max(COLUMNS(*))::VARCHAR,
        max_length: max(length(COLUMNS(*)::VARCHAR))::INTEGER
    } AS '\0'
    FROM (SELECT $fields FROM appointments)
)
SELECT field_name, unnest(figures) FROM (UNPIVOT wide ON $fields INTO NAME field_name VALUE figures)
