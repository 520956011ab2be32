WITH RECURSIVE entries AS (SELECT entry_id, [$features] AS v FROM cleaned_history WHERE $has_features),
nodes AS (
    SELECT *, list_position(string_split('$features', ', '), feature) AS place,
        node_value * tree_weight
            / if(model_name = 'gbt', 1, sum(tree_weight) FILTER (node_no = 1) OVER (PARTITION BY model_name)) AS output
    FROM saved_trees
),
visited AS (
    SELECT entry_id, model_name, tree_no, node_no, place, threshold, output, 0 AS credited, output AS credit
    FROM entries JOIN nodes ON node_no = 1
    UNION ALL
    SELECT entry_id, n.model_name, n.tree_no, n.node_no, n.place, n.threshold, n.output, w.place, n.output - w.output
    FROM visited w JOIN entries USING (entry_id)
        JOIN nodes n ON n.model_name = w.model_name AND n.tree_no = w.tree_no
            AND n.node_no = 2 * w.node_no::BIGINT + (v[w.place] > w.threshold)::INTEGER
)
SELECT model_name, entry_id,
    sum(if(credited = 0, credit, 0)) AS base_score,
    sum(if(credited = 1, credit, 0)) AS age_effect,
    sum(if(credited = 2, credit, 0)) AS scholarship_effect,
    sum(if(credited = 3, credit, 0)) AS hipertension_effect,
    sum(if(credited = 4, credit, 0)) AS diabetes_effect,
    sum(if(credited = 5, credit, 0)) AS alcoholism_effect,
    sum(if(credited = 6, credit, 0)) AS handcap_effect,
    sum(if(credited = 7, credit, 0)) AS sms_received_effect,
    sum(if(credited = 8, credit, 0)) AS wait_days_effect,
    sum(if(credited = 9, credit, 0)) AS gender_encoded_effect,
    sum(if(credited = 10, credit, 0)) AS appointment_weekday_effect,
    sum(credit) AS score
FROM visited
GROUP BY model_name, entry_id
