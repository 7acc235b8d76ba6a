-- One row per top-level object of each valid file.
WITH roots AS (SELECT file_name, TRY_CAST(content AS JSON) AS root FROM json_files),
objects AS (
    SELECT file_name,
           list_filter(CASE WHEN json_type(root) = 'ARRAY' THEN json_extract(root, '$[*]') ELSE [root] END,
                       lambda element: json_type(element) = 'OBJECT') AS docs
    FROM roots
)
SELECT file_name AS archivo_json, generate_subscripts(docs, 1)::INTEGER AS doc_index, unnest(docs) AS doc
FROM objects
