SELECT archivo_json, rfc, ejercicio, id_concepto, iddeclaracion, clave, valor_json, origen_campo
FROM published_fields
WHERE NOT is_item
