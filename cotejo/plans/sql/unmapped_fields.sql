SELECT f.* EXCLUDE (origen_campo, clave_pivote, valor_pivote)
FROM extract_document_fields f
LEFT JOIN load_dictionary ON id_diccionario = @integer(id_concepto) AND nombre_columna = campo_sat
WHERE nombre_tabla IS NULL
