WITH findings AS (
    SELECT archivo_json, iddeclaracion, id_ejecucion, started_at, count(*) AS n_fields,
           count(*) FILTER (estado = 'DIFERENTE') AS n_diferente
    FROM json_vs_gold_validation
    JOIN execution_starts USING (id_ejecucion)
    GROUP BY ALL
)
SELECT archivo_json, iddeclaracion, first(id_ejecucion ORDER BY started_at, id_ejecucion) AS first_ejecucion,
       last(id_ejecucion ORDER BY started_at, id_ejecucion) AS last_ejecucion, count(*) AS n_runs,
       last(n_fields ORDER BY started_at, id_ejecucion) AS n_fields,
       last(n_diferente ORDER BY started_at, id_ejecucion) AS n_diferente
FROM findings
GROUP BY ALL
