WITH bookings AS (
    FROM (SELECT *, $derived, 1 AS intercept FROM appointments) WHERE age BETWEEN 0 AND 115 AND $has_features
)
SELECT line_id, appointment_id, sum(coefficient * value / nullif(train_std, 0)) AS margin,
    1 / (1 + exp(-margin)) AS probability, (margin > 0)::INTEGER AS prediction
FROM bookings UNPIVOT (value FOR term IN ($features, intercept)) JOIN saved_weights USING (term)
GROUP BY line_id, appointment_id
