WITH misses AS (
    SELECT archivo_json, rfc, ejercicio, id_concepto, iddeclaracion, clave, valor_pivote, valor_json, tipo_registro,
           tabla_real, campo_real,
           CASE WHEN is_additional THEN '' ELSE 'NO_DISPONIBLE' END AS idejecucionprecarga,
           CASE WHEN is_additional THEN '' ELSE 'NO_DISPONIBLE' END AS idejecucionnpsi,
           CASE WHEN EXISTS (SELECT 1 FROM gold_rows g
                             WHERE g.tabla = lower(f.tabla_real) AND g.iddeclaracion = f.iddeclaracion
                               AND g.rfc = f.rfc AND g.ejercicio = @integer(f.ejercicio)) THEN 'PIVOT'
                WHEN EXISTS (SELECT 1 FROM gold_rows g
                             WHERE g.tabla = lower(f.tabla_real) AND g.iddeclaracion = f.iddeclaracion) THEN 'KEY'
                ELSE 'DECLARATION' END AS cause
    FROM gold_answers f
    WHERE status = 'NO_ENCONTRADO'
)
SELECT coalesce(COLUMNS(*), '') FROM misses
