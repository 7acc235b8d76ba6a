SELECT *, concept ->> 'Id' AS id_concepto, concept ->> 'Descripcion' AS descripcion
FROM (
    SELECT archivo_json, doc_index, doc ->> 'RFC' AS rfc, doc ->> 'Ejercicio' AS ejercicio,
           doc ->> 'FechaActualizacion' AS fechaactualizacion,
           unnest(json_extract(doc, '$.Conceptos[*]')) AS concept
    FROM published_documents
)
WHERE json_type(concept) = 'OBJECT'
