WITH cells AS (
    SELECT batch_no, feature, value FROM cleaned_history UNPIVOT INCLUDE NULLS (value FOR feature IN ($features))
),
sides AS (
    SELECT b.batch_no, feature, value, count(*) FILTER (c.batch_no = b.batch_no) AS own,
        count(*) FILTER (c.batch_no < b.batch_no) AS earlier
    FROM (SELECT DISTINCT batch_no FROM cells) b JOIN cells c ON c.batch_no <= b.batch_no
    WHERE b.batch_no > (SELECT min(batch_no) FROM cells)
    GROUP BY b.batch_no, feature, value
),
gaps AS (
    SELECT *, abs(own / sum(own) OVER one - earlier / sum(earlier) OVER one) AS gap
    FROM sides
    WINDOW one AS (PARTITION BY batch_no, feature)
)
SELECT batch_no, feature,
    sum(value * own) / nullif(sum(own) FILTER (value IS NOT NULL), 0) AS batch_mean,
    sum(value * earlier) / nullif(sum(earlier) FILTER (value IS NOT NULL), 0) AS earlier_mean,
    sum(gap) / 2 AS distance
FROM gaps
GROUP BY batch_no, feature
