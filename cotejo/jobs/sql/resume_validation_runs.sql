SELECT id_ejecucion, CASE WHEN exitosos = 0 THEN 'FAILED' ELSE 'DONE' END AS status, exitosos AS n_files,
       count(*) FILTER (estado = 'IGUAL') AS n_igual, count(*) FILTER (estado = 'DIFERENTE_FORMATO') AS n_formato,
       count(*) FILTER (estado = 'DIFERENTE') AS n_diferente
FROM (SELECT DISTINCT id_ejecucion, exitosos FROM fetch_execution_documents)
LEFT JOIN json_vs_gold_validation USING (id_ejecucion)
GROUP BY id_ejecucion, exitosos
