WITH outcomes AS (SELECT DISTINCT model_name, entry_id, scored_at::DATE AS day, label, prediction FROM $labelled)
SELECT model_name, day - days_back AS period_start, count(*) AS row_count, sum(label)::BIGINT AS positives,
    avg((prediction = label)::INTEGER) AS accuracy, avg(prediction) FILTER (label = 1) AS recall
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS days_back FROM outcomes)
GROUP BY model_name, period_start
