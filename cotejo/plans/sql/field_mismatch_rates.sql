WITH counts AS (
    SELECT @integer(id_concepto) AS concept, clave, count(*) AS n_compared,
           count(*) FILTER (estado = 'IGUAL') AS n_igual,
           count(*) FILTER (estado = 'DIFERENTE_FORMATO') AS n_formato,
           count(*) FILTER (estado = 'DIFERENTE') AS n_diferente,
           count(DISTINCT rfc) FILTER (estado = 'DIFERENTE') AS n_taxpayers
    FROM compare_json_gold
    GROUP BY ALL
)
SELECT *, n_diferente / n_compared AS rate,
       (row_number() OVER (PARTITION BY concept ORDER BY rate DESC, clave))::INTEGER AS position
FROM counts
