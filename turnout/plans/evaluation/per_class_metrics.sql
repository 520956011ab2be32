WITH counts AS (
    SELECT model_name, wanted AS label, count(*) FILTER (label = wanted) AS actual_rows,
        count(*) FILTER (prediction = wanted) AS predicted_rows,
        count(*) FILTER (label = wanted AND prediction = wanted) AS correct_rows
    FROM (SELECT *, unnest([0, 1]) AS wanted FROM $labelled)
    GROUP BY model_name, wanted
)
SELECT *, correct_rows / greatest(predicted_rows, 1) AS class_precision,
    correct_rows / greatest(actual_rows, 1) AS class_recall,
    2 * correct_rows / greatest(actual_rows + predicted_rows, 1) AS class_f1
FROM counts
