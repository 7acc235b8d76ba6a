WITH RECURSIVE nodes (archivo_json, names, is_element, node) AS (
    SELECT archivo_json, []::VARCHAR[], false, period FROM published_periods
    UNION ALL
    SELECT archivo_json, CASE WHEN is_array THEN names ELSE list_append(names, name) END, is_array, child
    FROM (
        SELECT archivo_json, names, json_type(node) = 'ARRAY' AS is_array, unnest(json_keys(node)) AS name,
               unnest(json_extract(node, '$.*') || json_extract(node, '$[*]')) AS child
        FROM nodes
    )
)
SELECT array_to_string(names, '.') AS path, names[-1] AS nombre_array, len(names)::INTEGER AS depth,
       count(*) AS n_items, count(DISTINCT archivo_json) AS n_files
FROM nodes
WHERE is_element AND json_type(node) = 'OBJECT' AND (node ->> 'Campos') IS NOT NULL
GROUP BY names
