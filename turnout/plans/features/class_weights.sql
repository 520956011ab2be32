SELECT entry_id, label, count(*) OVER (PARTITION BY label) AS class_rows,
    count(*) OVER () / (count(DISTINCT label) OVER () * class_rows) AS class_weight
FROM cleaned_history
