SELECT archivo_json, rfc, ejercicio, id_concepto, iddeclaracion, numerooperacion, clave, campo_sat, valor_json,
       origen_campo, clave_pivote, valor_pivote, estado AS tipo_registro, tabla_real, campo_real,
       'fiscal_anual.' || tabla_real AS tabla_completa, tabla_origen, campo_origen, campo_anidado
FROM extract_document_fields
JOIN dictionary_targets ON id_diccionario = @integer(id_concepto) AND nombre_columna = campo_sat
WHERE nombre_tabla IS NOT NULL
