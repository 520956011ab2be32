-- AUC-ROC by the rank-sum formula, with tied scores sharing their mean rank.
WITH matched AS (
    SELECT model_name, p.label, prediction, score, gender_encoded, scholarship, sms_received,
        age // 10 * 10 AS age_decade
    FROM $labelled p JOIN cleaned_history USING (entry_id)
),
ranked AS (
    SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mean_rank
    FROM matched UNPIVOT (group_value FOR group_name IN (gender_encoded, scholarship, sms_received, age_decade))
    WINDOW up AS (PARTITION BY model_name, group_name, group_value ORDER BY score)
)
SELECT model_name, group_name, group_value, count(*) AS row_count, sum(label)::BIGINT AS positives,
    avg(prediction) AS flagged_share, avg(prediction) FILTER (label = 1) AS recall,
    (sum(mean_rank * label) - positives * (positives + 1) / 2) / nullif(positives * (row_count - positives), 0)
        AS auc_roc
FROM ranked
GROUP BY model_name, group_name, group_value
