SELECT model_name, wanted AS label,
    count(*) FILTER (label = wanted AND prediction = 0) AS predicted_attended,
    count(*) FILTER (label = wanted AND prediction = 1) AS predicted_missed
FROM (SELECT *, unnest([0, 1]) AS wanted FROM $labelled)
GROUP BY model_name, wanted
