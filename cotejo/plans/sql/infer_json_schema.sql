SELECT source, path,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind) WHEN bool_and(kind IN ('long', 'double')) THEN 'double'
            ELSE 'string' END AS json_type,
       count(DISTINCT text_id) AS n_rows, count(*) AS n_values, count(*) - count(kind) AS n_nulls
FROM json_nodes
WHERE depth > 0
GROUP BY source, path
