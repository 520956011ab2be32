WITH verdicts AS (SELECT DISTINCT model_name, entry_id, prediction = label AS is_right FROM $labelled)
SELECT a.model_name AS model_a, b.model_name AS model_b,
    count(*) FILTER (a.is_right AND b.is_right) AS both_right,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
    count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
    count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
    pow(only_a_right - only_b_right, 2) / nullif(only_a_right + only_b_right, 0) AS mcnemar_statistic
FROM verdicts a JOIN verdicts b ON a.entry_id = b.entry_id AND a.model_name < b.model_name
GROUP BY model_a, model_b
