WITH cells AS (
    SELECT field_id, generate_subscripts(json_keys(cells), 1) AS rank, unnest(json_keys(cells)) AS name,
           unnest(json_extract_string(cells, '$.*')) AS value
    FROM silver_candidates
),
offers AS (
    SELECT * FROM cells
    WHERE value IS NOT NULL
      AND name NOT IN ('rfcdeclarante', 'numerooperacion', 'id_ejecucion', 'id_norm', 'tipoformulario', 'fecha_carga')
    QUALIFY row_number() OVER (PARTITION BY field_id ORDER BY rank, value) = 1
)
SELECT archivo_json, iddeclaracion, clave, valor_pivote, tabla_origen, campo_origen, name AS fallback_column,
       CASE WHEN field_id IN (SELECT field_id FROM silver_candidates) THEN @cleaned(value)
           ELSE 'SIN_RESULTADOS' END AS valor
FROM silver_requests
LEFT JOIN offers USING (field_id)
WHERE silver_error = 'COLUMNA_NO_EXISTE'
