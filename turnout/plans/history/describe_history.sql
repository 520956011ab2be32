WITH counts AS (SELECT count(*) AS row_count, count(COLUMNS(*)) AS '\0' FROM cleaned_history)
SELECT ordinal_position::INTEGER AS column_no, column_name,
    CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type,
    row_count, row_count - filled AS null_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled)
    JOIN information_schema.columns USING (column_name)
WHERE table_name = 'cleaned_history'
