SELECT id_diccionario, nombre_columna, nombre_tabla, estado, tabla_origen, campo_origen, count(*) AS n_copies,
       CASE WHEN nombre_tabla IS NULL THEN 'SIN_MAPEO' WHEN g.names IS NULL THEN 'TABLA_NO_EXISTE'
            WHEN list_contains(g.names, lower(campo_real)) THEN 'OK' ELSE 'COLUMNA_NO_EXISTE' END AS gold_status,
       CASE WHEN coalesce(tabla_origen, 'NULL') = 'NULL' OR coalesce(campo_origen, 'NULL') = 'NULL'
            THEN 'VALOR_SOLO_EN_PRECARGA'
            WHEN s.names IS NULL THEN 'TABLA_NO_EXISTE'
            WHEN list_contains(s.names, lower(campo_origen)) THEN 'OK' ELSE 'COLUMNA_NO_EXISTE' END AS silver_status
FROM dictionary_targets
LEFT JOIN (SELECT tabla, list(column_name) AS names FROM gold_columns GROUP BY tabla) g ON g.tabla = lower(tabla_real)
LEFT JOIN silver_schemas s ON s.tabla = lower(tabla_origen)
GROUP BY ALL
