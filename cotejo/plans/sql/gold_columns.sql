-- The columns of each gold table. The outer joins give one row even for an empty table.
WITH names AS (
    SELECT 'gold_returns' AS tabla, json_keys(to_json(t)) AS names
    FROM (SELECT g.* FROM (SELECT 1) LEFT JOIN gold_returns g ON false) t
    UNION ALL
    SELECT 'gold_losses', json_keys(to_json(t))
    FROM (SELECT g.* FROM (SELECT 1) LEFT JOIN gold_losses g ON false) t
    UNION ALL
    SELECT 'gold_incentives', json_keys(to_json(t))
    FROM (SELECT g.* FROM (SELECT 1) LEFT JOIN gold_incentives g ON false) t
    UNION ALL
    SELECT 'gold_taxpayers', json_keys(to_json(t))
    FROM (SELECT g.* FROM (SELECT 1) LEFT JOIN gold_taxpayers g ON false) t
)
SELECT tabla, unnest(names) AS column_name,
       generate_subscripts(names, 1) > list_position(names, 'fecha_carga') AS is_value
FROM names
