WITH firsts AS (
    SELECT *, $derived, 1 AS intercept
    FROM export_rows
    WHERE appointment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY export_no, appointment_id ORDER BY line_id) = 1
),
open AS (
    FROM firsts
    WHERE no_show IS NULL AND age BETWEEN 0 AND 115 AND $has_features
    QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY export_no) = 1
),
scores AS (
    SELECT appointment_id, export_no AS scored_export, sum(coefficient * value / nullif(train_std, 0)) AS margin
    FROM open UNPIVOT (value FOR term IN ($features, intercept)) JOIN saved_weights USING (term)
    GROUP BY ALL
)
SELECT s.appointment_id, scored_export, 1 / (1 + exp(-margin)) AS probability, (margin > 0)::INTEGER AS prediction,
    min(export_no) AS outcome_export, arg_min(label, export_no) AS label
FROM scores s LEFT JOIN firsts f
    ON f.appointment_id = s.appointment_id AND export_no > scored_export AND no_show IN ('Yes', 'No')
GROUP BY s.appointment_id, scored_export, margin
