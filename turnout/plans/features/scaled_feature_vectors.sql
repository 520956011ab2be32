WITH cells AS (
    SELECT entry_id, CASE WHEN $appointment_bucket >= 80 THEN 'test' ELSE 'train' END AS split_name, label,
        unnest([$features])::DOUBLE AS value, generate_subscripts([$features], 1) AS place
    FROM cleaned_history
    WHERE appointment_id IS NOT NULL AND $has_features
),
deviations AS (
    SELECT place, stddev_samp(value) FILTER (split_name = 'train') AS deviation FROM cells GROUP BY place
)
SELECT entry_id, split_name, label, list(value ORDER BY place) AS features,
    list(CASE WHEN deviation > 0 THEN value / deviation ELSE 0 END ORDER BY place) AS scaled_features
FROM cells JOIN deviations USING (place)
GROUP BY entry_id, split_name, label
