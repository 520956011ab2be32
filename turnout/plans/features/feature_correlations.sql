WITH names AS (
    SELECT unnest(names) AS name, generate_subscripts(names, 1) AS place
    FROM (SELECT string_split('$features, label', ', ') AS names)
),
vectors AS (SELECT [$features, label] AS v FROM cleaned_history)
SELECT a.name AS column_a, b.name AS column_b, regr_count(v[a.place], v[b.place])::BIGINT AS pair_count,
    nullif(corr(v[a.place], v[b.place]), 'NaN'::DOUBLE) AS correlation
FROM names a JOIN names b ON a.place < b.place LEFT JOIN vectors ON true
GROUP BY a.name, b.name
