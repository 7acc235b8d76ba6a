WITH compared AS (
    SELECT @integer(ejercicio) AS ejercicio, @integer(id_concepto) AS concept, lower(tabla_real) AS tabla,
           iddeclaracion, estado
    FROM compare_json_gold
)
SELECT grouping(ejercicio, concept, tabla)::INTEGER AS level, ejercicio, concept, tabla, count(*) AS n_compared,
       count(*) FILTER (estado = 'DIFERENTE_FORMATO') AS n_formato,
       count(*) FILTER (estado = 'DIFERENTE') AS n_diferente,
       count(DISTINCT iddeclaracion) AS n_declarations,
       count(DISTINCT iddeclaracion) FILTER (estado = 'DIFERENTE') AS n_affected
FROM compared
GROUP BY CUBE (ejercicio, concept, tabla)
HAVING count(*) > 0
