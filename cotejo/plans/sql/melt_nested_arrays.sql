SELECT archivo_json, rfc, ejercicio, id_concepto, iddeclaracion, clave, valor_json, origen_campo,
       clave_pivote, valor_pivote
FROM published_fields
WHERE is_item
