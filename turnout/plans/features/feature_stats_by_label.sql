SELECT feature, label, count(value) AS value_count, count(*) - count(value) AS null_count,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    stddev_samp(value) AS std_value, quantile_disc(value, 0.5) AS median_value
FROM cleaned_history UNPIVOT INCLUDE NULLS (value FOR feature IN ($features))
GROUP BY feature, label
