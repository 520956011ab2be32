WITH counts AS (
    SELECT batch_no, wanted AS label, count(*) FILTER (label = wanted) AS row_count, count(*) AS batch_rows
    FROM (SELECT *, unnest([0, 1]) AS wanted FROM cleaned_history)
    GROUP BY batch_no, wanted
)
SELECT batch_no, label, row_count, row_count / batch_rows AS batch_share,
    (sum(row_count) OVER (PARTITION BY label ORDER BY batch_no))::BIGINT AS history_count
FROM counts
