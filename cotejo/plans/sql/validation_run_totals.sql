WITH outcomes AS (
    SELECT 'ORO' AS layer, id_ejecucion, status FROM run_files LEFT JOIN gold_lookup USING (archivo_json)
    UNION ALL
    SELECT 'SILVER', id_ejecucion, status FROM run_files LEFT JOIN silver_lookup USING (archivo_json)
)
SELECT id_ejecucion, layer, count(status) AS procesados, count(*) FILTER (status = 'ENCONTRADO') AS encontrados,
       count(*) FILTER (status = 'NO_ENCONTRADO') AS no_encontrados,
       count(*) FILTER (status = 'VALOR_SOLO_EN_PRECARGA') AS solo_precarga,
       count(*) FILTER (status IN ('TABLA_NO_EXISTE', 'COLUMNA_NO_EXISTE')) AS errores
FROM outcomes
GROUP BY ALL
