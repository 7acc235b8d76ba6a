WITH damaged AS (
    SELECT DISTINCT archivo_json
    FROM fetch_execution_documents
    WHERE status = 'MISSING' OR archivo_json IN (SELECT archivo_json FROM read_json_documents WHERE NOT readable)
       OR archivo_json IN (SELECT archivo_json FROM stale_documents)
),
wanted AS (
    SELECT DISTINCT archivo_json, concepto AS id_concepto, identificadordeclaracion AS iddeclaracion, rfc, ejercicio,
           id_diccionario, nombre_columna, lower(tabla_real) AS tabla, lower(campo_real) AS column_name,
           tabla IN ('gold_losses', 'gold_incentives') AS is_item
    FROM run_manifest
    JOIN damaged ON archivo_json = rfc || '-' || ejercicio || '.json'
    JOIN dictionary_targets ON id_diccionario = @integer(concepto)
    WHERE nombre_columna = 'IdEstatusPago' OR starts_with(nombre_columna, 'SAT_')
),
items AS (
    SELECT row_id, @integer(id_concepto) AS id_diccionario, nombre_array, value AS valor_pivote, true AS is_item
    FROM gold_cells
    JOIN pivot_keys ON column_name = lower('sat_' || clave_pivote) AND value IS NOT NULL
)
SELECT archivo_json, id_concepto, iddeclaracion,
       coalesce(nombre_array, if(nombre_columna = 'IdEstatusPago', 'Metadato_SAT', 'Campos_Directos')) AS origen_campo,
       valor_pivote, regexp_replace(nombre_columna, '^SAT_', '') AS clave, rfc, ejercicio::VARCHAR AS ejercicio,
       first(value ORDER BY fecha_carga DESC, value) AS valor_json
FROM wanted
JOIN gold_cells USING (tabla, column_name, rfc, ejercicio, iddeclaracion)
LEFT JOIN items USING (row_id, id_diccionario, is_item)
WHERE value IS NOT NULL AND is_item = (nombre_array IS NOT NULL)
GROUP BY ALL
