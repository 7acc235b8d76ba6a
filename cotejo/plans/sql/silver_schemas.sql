-- The column names of each flattened silver table. The outer joins give one row even for an empty table.
SELECT 'silver_returns' AS tabla, json_keys(to_json(t)) AS names
FROM (SELECT s.* FROM (SELECT 1) LEFT JOIN flatten_silver_returns s ON false) t
UNION ALL
SELECT 'silver_losses', json_keys(to_json(t))
FROM (SELECT s.* FROM (SELECT 1) LEFT JOIN flatten_silver_losses s ON false) t
UNION ALL
SELECT 'silver_incentives', json_keys(to_json(t))
FROM (SELECT s.* FROM (SELECT 1) LEFT JOIN flatten_silver_incentives s ON false) t
UNION ALL
SELECT 'silver_taxpayers', json_keys(to_json(t))
FROM (SELECT s.* FROM (SELECT 1) LEFT JOIN flatten_silver_taxpayers s ON false) t
