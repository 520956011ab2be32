WITH points AS (
    SELECT model_name, score,
        sum(sum(label)) OVER down / nullif(sum(sum(label)) OVER model, 0) AS recall,
        sum(sum(1 - label)) OVER down / nullif(sum(sum(1 - label)) OVER model, 0) AS fallout,
        sum(sum(label)) OVER down / sum(count(*)) OVER down AS hit_rate
    FROM $labelled
    GROUP BY model_name, score
    WINDOW model AS (PARTITION BY model_name), down AS (PARTITION BY model_name ORDER BY score DESC)
),
strips AS (
    SELECT model_name,
        (fallout - lag(fallout, 1, 0) OVER down) * (recall + lag(recall, 1, 0) OVER down) / 2 AS roc,
        (recall - lag(recall, 1, 0) OVER down) * (hit_rate + lag(hit_rate, 1, hit_rate) OVER down) / 2 AS pr
    FROM points
    WINDOW down AS (PARTITION BY model_name ORDER BY score DESC)
),
areas AS (
    SELECT model_name, sum(roc) AS auc_roc, sum(pr) FILTER (roc IS NOT NULL) AS auc_pr
    FROM strips
    GROUP BY model_name
),
cells AS (
    SELECT model_name, count(*) AS n,
        count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
        count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 1 AND prediction = 1) AS tp
    FROM $labelled
    GROUP BY model_name
)
SELECT model_name, auc_roc, auc_pr, (tp + tn) / n AS accuracy,
    ((tp + fn) * tp / greatest(tp + fp, 1) + (tn + fp) * tn / greatest(tn + fn, 1)) / n AS weighted_precision,
    (tp + tn) / n AS weighted_recall,
    ((tp + fn) * 2 * tp / greatest(2 * tp + fp + fn, 1) + (tn + fp) * 2 * tn / greatest(2 * tn + fp + fn, 1)) / n
        AS weighted_f1,
    tn, fp, fn, tp, auc_roc - min(auc_roc) OVER () AS gain_over_worst,
    auc_roc IS NOT NULL AND row_number() OVER (
        ORDER BY round(auc_roc, 12) DESC NULLS LAST,
            list_position(['logistic_regression', 'random_forest', 'gbt'], model_name)
    ) = 1 AS is_best
FROM areas JOIN cells USING (model_name)
