-- The root and every value below it, of each text that is a JSON object.
WITH RECURSIVE nodes (source, text_id, rfcdeclarante, fecha_carga, path, indexed_path, depth, node) AS (
    SELECT source, row_number() OVER (), rfcdeclarante, fecha_carga, '$', '$', 0, @object(json_text) AS root
    FROM json_texts
    WHERE root IS NOT NULL
    UNION ALL
    SELECT source, text_id, rfcdeclarante, fecha_carga, path || coalesce('.' || name, '[]'),
           indexed_path || coalesce('.' || name, '[' || (rank - 1) || ']'), depth + 1, child
    FROM (
        SELECT * EXCLUDE (node, children), unnest(json_keys(node)) AS name, generate_subscripts(children, 1) AS rank,
               unnest(children) AS child
        FROM (SELECT *, json_extract(node, '$.*') || json_extract(node, '$[*]') AS children FROM nodes)
    )
)
SELECT * EXCLUDE (node),
       CASE coalesce(json_type(node), 'NULL') WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'long'
            WHEN 'UBIGINT' THEN 'long' WHEN 'NULL' THEN NULL ELSE lower(json_type(node)) END AS kind,
       CASE WHEN kind NOT IN ('object', 'array') THEN node ->> '$' END AS value
FROM nodes
