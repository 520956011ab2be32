WITH RECURSIVE entries AS (SELECT entry_id, [$features] AS v FROM cleaned_history WHERE $has_features),
nodes AS (SELECT *, list_position(string_split('$features', ', '), feature) AS place FROM saved_trees),
visited AS (
    SELECT entry_id, model_name, tree_no, node_no, place, threshold, tree_weight, node_value
    FROM entries JOIN nodes ON node_no = 1
    UNION ALL
    SELECT entry_id, n.model_name, n.tree_no, n.node_no, n.place, n.threshold, n.tree_weight, n.node_value
    FROM visited w JOIN entries USING (entry_id)
        JOIN nodes n ON n.model_name = w.model_name AND n.tree_no = w.tree_no
            AND n.node_no = 2 * w.node_no::BIGINT + (v[w.place] > w.threshold)::INTEGER
),
outputs AS (
    SELECT model_name, entry_id, tree_weight, tree_weight * arg_max(node_value, node_no) AS output
    FROM visited
    GROUP BY model_name, entry_id, tree_no, tree_weight
)
SELECT model_name, entry_id,
    CASE model_name WHEN 'gbt' THEN 1 / (1 + exp(-2 * sum(output))) ELSE sum(output) / sum(tree_weight) END
        AS probability,
    (probability > 0.5)::INTEGER AS prediction
FROM outputs
GROUP BY model_name, entry_id
