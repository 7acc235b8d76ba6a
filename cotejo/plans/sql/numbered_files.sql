SELECT file_name AS archivo_json, row_number() OVER (ORDER BY file_name) AS numero_json, strlen(content) AS size_bytes
FROM json_files
