SELECT id_ejecucion, archivo_json,
       CASE WHEN content IS NULL THEN 'MISSING' WHEN content = '' THEN 'EMPTY' ELSE 'OK' END AS status,
       strlen(content) AS size_bytes,
       count(nullif(content, '')) OVER run AS exitosos, count(*) OVER run - exitosos AS fallidos
FROM (SELECT DISTINCT id_ejecucion, archivo_json FROM naming_manifest_rows)
LEFT JOIN json_files ON file_name = archivo_json
WINDOW run AS (PARTITION BY id_ejecucion)
