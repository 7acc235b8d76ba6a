SELECT id_ejecucion, count(*) AS n_rows, count(*) FILTER (estado = 'DIFERENTE') AS n_diferente,
       count(DISTINCT archivo_json) AS n_files,
       sum(length(valor_json_precarga) + length(valor_oro_precarga))::BIGINT AS value_chars
FROM json_vs_gold_validation
GROUP BY id_ejecucion
