-- Downloads and pivot columns are settled for each run from its own fields alone.
WITH fields AS (
    SELECT id_ejecucion, numero_json, g.*, lower(g.tabla_origen) AS tabla, silver_error
    FROM run_files
    JOIN gold_answers g USING (archivo_json)
    JOIN silver_requests USING (field_id)
),
downloads AS (
    SELECT id_ejecucion, iddeclaracion, min(idejecucionnpsi) AS download
    FROM (SELECT DISTINCT id_ejecucion, iddeclaracion, lower(tabla_real) AS tabla
          FROM fields WHERE tipo_registro = 'ORIGINAL')
    JOIN gold_rows USING (iddeclaracion, tabla)
    GROUP BY ALL
),
pivots AS (
    SELECT id_ejecucion, clave AS clave_pivote, tabla, min(origin) AS silver_pivot
    FROM (SELECT DISTINCT id_ejecucion, clave, lower(campo_origen) AS origin FROM fields)
    JOIN (SELECT tabla, unnest(names) AS origin FROM silver_schemas) USING (origin)
    GROUP BY ALL
),
chosen AS (
    SELECT id_ejecucion, field_id, first(value ORDER BY value NULLS FIRST) AS valor_silver, true AS is_found
    FROM (
        SELECT id_ejecucion, field_id, s.cells ->> lower(f.campo_origen) AS value
        FROM fields f
        JOIN downloads USING (id_ejecucion, iddeclaracion)
        LEFT JOIN pivots USING (id_ejecucion, clave_pivote, tabla)
        JOIN silver_rows s ON s.tabla = f.tabla AND s.rfc = f.rfc AND s.numerooperacion = f.numerooperacion
            AND s.id_norm = @download(download)
        WHERE (s.tabla = 'silver_taxpayers' OR s.tipoformulario = f.id_concepto)
          AND (silver_pivot IS NULL OR coalesce(valor_pivote, 'null') = 'null'
               OR (s.cells ->> silver_pivot) = valor_pivote)
    )
    GROUP BY ALL
)
SELECT id_ejecucion, numero_json, archivo_json, rfc, ejercicio, iddeclaracion,
       concat(tabla_origen, '.', campo_origen) AS ruta_silver_descarga,
       concat(tabla_completa, '.', campo_real) AS ruta_oro_precarga,
       concat(id_concepto, '.', clave) AS ruta_json_precarga,
       CASE WHEN silver_error = 'VALOR_SOLO_EN_PRECARGA' THEN silver_error
            WHEN silver_error IS NOT NULL THEN 'ERROR: ' || ruta_silver_descarga
            WHEN is_found THEN @cleaned(valor_silver) ELSE 'Sin resultados' END AS valor_silver_descarga,
       CASE status WHEN 'ENCONTRADO' THEN @cleaned(valor_oro) WHEN 'NO_ENCONTRADO' THEN 'Sin resultados'
            ELSE 'ERROR: ' || ruta_oro_precarga END AS valor_oro_precarga,
       coalesce(valor_json, 'NULL') AS valor_json_precarga,
       @verdict(valor_silver_descarga, valor_oro_precarga) AS estado_oro,
       @verdict(valor_silver_descarga, valor_json_precarga) AS estado_json,
       coalesce(tipo_registro, 'ORIGINAL') AS tipo_registro,
       CASE status WHEN 'ENCONTRADO' THEN coalesce(idejecucionprecarga, '') WHEN 'NO_ENCONTRADO' THEN 'NO_DISPONIBLE'
            ELSE 'ERROR' END AS idejecucionprecarga,
       CASE status WHEN 'ENCONTRADO' THEN coalesce(idejecucionnpsi, '') WHEN 'NO_ENCONTRADO' THEN 'NO_DISPONIBLE'
            ELSE 'ERROR' END AS idejecucionnpsi
FROM fields
LEFT JOIN chosen USING (id_ejecucion, field_id)
