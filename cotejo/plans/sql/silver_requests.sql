SELECT f.*, @download(ids.idejecucionnpsi) AS id_norm, t.clave_pivote_s,
       CASE WHEN coalesce(tabla_origen, 'NULL') = 'NULL' OR coalesce(campo_origen, 'NULL') = 'NULL'
            THEN 'VALOR_SOLO_EN_PRECARGA'
            WHEN s.names IS NULL THEN 'TABLA_NO_EXISTE'
            WHEN NOT list_contains(s.names, lower(campo_origen)) THEN 'COLUMNA_NO_EXISTE' END AS silver_error
FROM field_requests f
LEFT JOIN declaration_execution_ids ids ON ids.iddeclaracion = f.iddeclaracion
LEFT JOIN translate_pivot_keys t ON t.clave_pivote = f.clave_pivote AND t.tabla = lower(f.tabla_origen)
LEFT JOIN silver_schemas s ON s.tabla = lower(f.tabla_origen)
