WITH candidates AS (
    SELECT model_name, p AS threshold, (sum(sum(label)) OVER down)::BIGINT AS tp,
        (sum(sum(1 - label)) OVER down)::BIGINT AS fp,
        (sum(sum(label)) OVER (PARTITION BY model_name) - tp)::BIGINT AS fn
    FROM $labelled
    GROUP BY model_name, p
    WINDOW down AS (PARTITION BY model_name ORDER BY p DESC)
)
SELECT *, 2 * tp / (2 * tp + fp + fn) AS f1
FROM candidates
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1
