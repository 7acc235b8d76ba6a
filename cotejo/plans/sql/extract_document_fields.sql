WITH operations AS (
    SELECT DISTINCT archivo_json, rfc, ejercicio, iddeclaracion, valor_json AS numerooperacion
    FROM published_fields
    WHERE clave = '24006'
)
SELECT numero_json, archivo_json, rfc, ejercicio, fechaactualizacion, id_concepto, descripcion, iddeclaracion,
       numerooperacion, clave, CASE WHEN clave = 'IdEstatusPago' THEN clave ELSE 'SAT_' || clave END AS campo_sat,
       valor_json, origen_campo, clave_pivote, valor_pivote
FROM published_fields
JOIN numbered_files USING (archivo_json)
LEFT JOIN operations USING (archivo_json, rfc, ejercicio, iddeclaracion)
