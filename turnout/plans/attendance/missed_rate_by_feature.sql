WITH latest AS (
    FROM cleaned_history
    WHERE appointment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY entry_id DESC) = 1
)
SELECT feature, feature_value, count(*) AS appointment_count, sum(label)::BIGINT AS missed,
    avg(label) AS missed_rate, avg(label) / (SELECT nullif(avg(label), 0) FROM latest) AS relative_rate
FROM latest UNPIVOT (feature_value FOR feature IN ($features))
GROUP BY feature, feature_value
