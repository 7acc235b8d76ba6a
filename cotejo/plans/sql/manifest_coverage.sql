SELECT archivo_json,
       CASE WHEN size_bytes IS NULL THEN 'MISSING' WHEN count(id_ejecucion) = 0 THEN 'UNLISTED'
            WHEN size_bytes = 0 THEN 'EMPTY' WHEN size_bytes < 200 THEN 'SMALL' ELSE 'OK' END AS status,
       size_bytes, count(DISTINCT id_ejecucion) AS n_executions,
       count(DISTINCT identificadordeclaracion) AS n_declarations
FROM numbered_files
FULL JOIN naming_manifest_rows USING (archivo_json)
GROUP BY archivo_json, size_bytes
