-- AUC-ROC by the rank-sum formula, with tied scores sharing their mean rank.
WITH ranked AS (
    SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mean_rank
    FROM (SELECT *, date_trunc('month', scored_at)::DATE AS month_start FROM $labelled)
    WINDOW up AS (PARTITION BY month_start, model_name ORDER BY score)
),
areas AS (
    SELECT month_start, model_name,
        list_position(['logistic_regression', 'random_forest', 'gbt'], model_name) AS place,
        (sum(mean_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0)
            AS auc
    FROM ranked
    GROUP BY month_start, model_name
)
SELECT month_start,
    max(auc) FILTER (model_name = 'logistic_regression') AS auc_logistic_regression,
    max(auc) FILTER (model_name = 'random_forest') AS auc_random_forest,
    max(auc) FILTER (model_name = 'gbt') AS auc_gbt,
    first(model_name ORDER BY round(auc, 9) DESC, place) FILTER (auc IS NOT NULL) AS best_model,
    first(model_name ORDER BY round(auc, 9), place) FILTER (auc IS NOT NULL) AS worst_model
FROM areas
GROUP BY month_start
