SELECT numero_json, archivo_json, doc_index, rfc, 'NO_PROCESADO' AS estado, 'SIN_CAMPOS_CLAVE' AS razon,
       'JSON "' || archivo_json || '" (RFC: ' || coalesce(rfc, 'None')
           || ') NO FUE PROCESADO YA QUE NO TIENE CAMPOS CLAVE PARA VALIDAR.' AS mensaje
FROM read_json_documents
ANTI JOIN published_fields USING (archivo_json, doc_index)
