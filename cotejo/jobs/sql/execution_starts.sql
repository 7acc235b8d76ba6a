SELECT id_ejecucion, min(fecha_carga) AS started_at FROM run_manifest GROUP BY id_ejecucion
