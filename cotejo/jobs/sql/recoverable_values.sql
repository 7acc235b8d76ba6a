-- For each value that gold lacks, the newest one in silver, before it is typed.
WITH absent AS (
    SELECT f.*, lower(f.tabla_real) AS tabla, lower(f.campo_real) AS gold_column, @integer(f.ejercicio) AS year
    FROM silver_requests f
    JOIN gold_answers USING (field_id)
    WHERE status = 'NO_ENCONTRADO' AND (f.rfc || f.iddeclaracion || year) IS NOT NULL
),
sources AS (
    SELECT field_id, s.cells ->> lower(campo_origen) AS value, (s.cells ->> 'fecha_carga')::TIMESTAMP AS loaded_at
    FROM absent f
    JOIN silver_rows s ON s.tabla = lower(tabla_origen) AND s.rfc = f.rfc AND s.numerooperacion = f.numerooperacion
    WHERE silver_error IS NULL AND (s.tabla = 'silver_taxpayers' OR tipoformulario = id_concepto)
      AND (clave_pivote_s IS NULL OR coalesce(valor_pivote, 'null') = 'null'
           OR (s.cells ->> clave_pivote_s) = valor_pivote)
)
SELECT tabla, gold_column, rfc, year AS ejercicio, iddeclaracion, clave_pivote, valor_pivote,
       first(value ORDER BY loaded_at DESC NULLS LAST, value NULLS LAST) AS valor_silver,
       count(loaded_at) > 0 AS has_source
FROM absent f
LEFT JOIN sources USING (field_id)
WHERE coalesce((SELECT bool_or(coalesce(g.rfc = f.rfc AND g.ejercicio = year, false))
                FROM gold_rows g WHERE g.tabla = f.tabla AND g.iddeclaracion = f.iddeclaracion), true)
GROUP BY ALL
