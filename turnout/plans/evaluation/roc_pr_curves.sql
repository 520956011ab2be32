SELECT model_name, row_number() OVER down AS point_no, score AS threshold,
    (sum(sum(label)) OVER down)::BIGINT AS tp, (sum(sum(1 - label)) OVER down)::BIGINT AS fp,
    tp / nullif(sum(sum(label)) OVER model, 0) AS recall,
    fp / nullif(sum(sum(1 - label)) OVER model, 0) AS false_positive_rate,
    tp / (tp + fp) AS point_precision
FROM $labelled
GROUP BY model_name, score
WINDOW model AS (PARTITION BY model_name), down AS (PARTITION BY model_name ORDER BY score DESC)
