SELECT archivo_json, rfc, ejercicio, id_concepto, iddeclaracion, numerooperacion, id_norm, clave, clave_pivote,
       valor_pivote, tabla_origen, campo_origen, valor_json, valor_silver, status
FROM silver_answers
