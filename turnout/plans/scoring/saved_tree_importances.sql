WITH nodes AS (
    SELECT model_name, feature AS used, CASE WHEN feature IS NOT NULL THEN gain * row_count END AS credit,
        CASE WHEN model_name = 'gbt' THEN 1 ELSE sum(credit) OVER (PARTITION BY model_name, tree_no) END
            AS divisor,
        string_split('$features', ', ') AS names
    FROM saved_trees
),
credits AS (
    SELECT model_name, feature, place, sum(credit / nullif(divisor, 0)) FILTER (used = feature) AS credit
    FROM (SELECT *, unnest(names) AS feature, generate_subscripts(names, 1) AS place FROM nodes)
    GROUP BY model_name, feature, place
),
shares AS (
    SELECT *, coalesce(credit / nullif(sum(credit) OVER (PARTITION BY model_name), 0), 0) AS importance
    FROM credits
)
SELECT model_name, feature, importance,
    (row_number() OVER (PARTITION BY model_name ORDER BY importance DESC, place))::INTEGER AS importance_rank
FROM shares
