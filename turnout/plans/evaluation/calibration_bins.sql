SELECT model_name, least(floor(10 * p), 9)::INTEGER AS bin_no, count(*) AS row_count,
    avg(p) AS mean_probability, avg(label) AS observed_rate, avg((p - label) * (p - label)) AS brier_score
FROM $labelled
GROUP BY model_name, bin_no
