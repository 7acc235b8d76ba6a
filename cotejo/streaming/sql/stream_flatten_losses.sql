SELECT DISTINCT * EXCLUDE (id_ejecucion) FROM flatten_silver_losses WHERE fila IS NOT NULL
