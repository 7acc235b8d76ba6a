SELECT file_name AS archivo_json, modified_at, max(fecha_carga) AS gold_loaded_at,
       (epoch_us(max(fecha_carga)) - epoch_us(modified_at)) // 1000000 AS lag_seconds, count(*) AS n_newer_rows,
       string_agg(DISTINCT tabla, ',' ORDER BY tabla) AS gold_tables
FROM json_files
JOIN gold_rows ON file_name = rfc || '-' || ejercicio || '.json'
WHERE fecha_carga > modified_at
GROUP BY file_name, modified_at
