WITH ranked AS (
    SELECT *, sum(label) OVER model AS all_positives, avg(label) OVER model AS base_rate,
        (1 + 10 * (row_number() OVER (model ORDER BY score DESC, entry_id) - 1) // count(*) OVER model)::INTEGER
            AS decile
    FROM $labelled
    WINDOW model AS (PARTITION BY model_name)
)
SELECT model_name, decile, count(*) AS row_count, sum(label)::BIGINT AS positives, min(score) AS min_score,
    sum(sum(label)) OVER (PARTITION BY model_name ORDER BY decile) / nullif(all_positives, 0) AS captured_share,
    avg(label) / nullif(base_rate, 0) AS lift
FROM ranked
GROUP BY model_name, decile, all_positives, base_rate
