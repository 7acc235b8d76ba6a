WITH fields AS (
    SELECT *, count(*) FILTER (estado = 'DIFERENTE') OVER (PARTITION BY rfc, clave) AS key_failures FROM gold_answers
)
SELECT rfc, count(DISTINCT archivo_json) AS n_files, count(DISTINCT iddeclaracion) AS n_declarations,
       count(*) AS n_fields,
       count(*) FILTER (status = 'NO_ENCONTRADO') AS n_not_found, count(*) FILTER (estado = 'DIFERENTE') AS n_diferente,
       count(*) FILTER (estado <> 'DIFERENTE') / count(*) AS match_rate,
       first(clave ORDER BY key_failures DESC, clave) FILTER (key_failures > 0) AS worst_clave
FROM fields
GROUP BY rfc
