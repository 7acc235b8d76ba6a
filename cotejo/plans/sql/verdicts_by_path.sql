SELECT ruta_json_precarga, ruta_oro_precarga, ruta_silver_descarga,
       @verdict(valor_silver_descarga, valor_oro_precarga) AS estado_oro,
       @verdict(valor_silver_descarga, valor_json_precarga) AS estado_json,
       count(*) AS n_fields, count(DISTINCT iddeclaracion) AS n_declarations
FROM three_way_values
GROUP BY ALL
