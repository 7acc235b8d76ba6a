SELECT id_ejecucion, row_number() OVER (PARTITION BY id_ejecucion ORDER BY archivo_json) AS numero_json, archivo_json
FROM fetch_execution_documents
WHERE status = 'OK'
