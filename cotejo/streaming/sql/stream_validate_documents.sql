SELECT file_name AS archivo_json, modified_at, count(*) FILTER (estado = 'IGUAL') AS n_igual,
       count(*) FILTER (estado = 'DIFERENTE_FORMATO') AS n_formato,
       count(*) FILTER (estado = 'DIFERENTE') AS n_diferente,
       count(*) FILTER (status = 'NO_ENCONTRADO') AS n_not_found, count(gold_error) AS n_errors,
       (SELECT count(*) FROM unmapped_fields u WHERE u.archivo_json = file_name) AS n_unmapped
FROM json_files
LEFT JOIN gold_answers g ON g.archivo_json = file_name
GROUP BY file_name, modified_at
