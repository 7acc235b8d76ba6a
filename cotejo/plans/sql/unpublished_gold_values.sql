WITH published AS (
    SELECT DISTINCT rfc, @integer(f.ejercicio) AS ejercicio, iddeclaracion, @integer(id_concepto) AS concept, campo_sat
    FROM extract_document_fields f
),
expected AS (
    SELECT DISTINCT rfc, ejercicio, iddeclaracion, concept, nombre_columna AS campo_sat
    FROM (SELECT DISTINCT * EXCLUDE (campo_sat) FROM published)
    JOIN load_dictionary ON id_diccionario = concept AND lower(nombre_tabla) = 'gold_returns'
)
SELECT rfc, ejercicio, iddeclaracion, concept, campo_sat, min(value) AS valor_oro
FROM (SELECT * FROM expected EXCEPT SELECT * FROM published)
JOIN gold_cells USING (rfc, ejercicio, iddeclaracion)
WHERE tabla = 'gold_returns' AND column_name = lower(campo_sat) AND value IS NOT NULL
GROUP BY ALL
