WITH fields AS (
    SELECT rfc, @integer(f.ejercicio) AS ejercicio, iddeclaracion, @integer(id_concepto) AS concept,
           CASE WHEN is_item THEN origen_campo END AS nombre_array, valor_pivote, clave, archivo_json,
           @cleaned(valor_json) AS value, @numeral(valor_json) AS number
    FROM published_fields f
    WHERE NOT is_item OR trim(valor_pivote, ' ') <> ''
)
SELECT rfc, ejercicio, iddeclaracion, concept, nombre_array, valor_pivote, clave, count(*) AS n_fields,
       count(DISTINCT archivo_json) AS n_files, min(value) AS least_value, max(value) AS greatest_value
FROM fields
WHERE (rfc || ejercicio || iddeclaracion || concept) IS NOT NULL
GROUP BY ALL
HAVING least_value <> greatest_value AND NOT (count(number) = count(*) AND max(number) - min(number) < 1e-10)
