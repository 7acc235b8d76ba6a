SELECT date_trunc('hour', fecha_carga) AS window_start, @download(id_ejecucion) AS id_norm, count(*) AS n_rows,
       count(DISTINCT (rfcdeclarante, numerooperacion))
           FILTER ((rfcdeclarante || numerooperacion) IS NOT NULL) AS n_operations,
       count(*) FILTER (rfcdeclarante IS NULL OR numerooperacion IS NULL) AS n_no_key,
       count(*) FILTER (determinacion IS NOT NULL AND @object(determinacion) IS NULL
                        OR ingresos IS NOT NULL AND @object(ingresos) IS NULL) AS n_bad_json
FROM silver_returns
GROUP BY ALL
