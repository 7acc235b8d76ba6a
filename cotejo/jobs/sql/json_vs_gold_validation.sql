SELECT id_ejecucion, numero_json, archivo_json, rfc, ejercicio, iddeclaracion,
       concat(id_concepto, '. ', clave) AS ruta_json_precarga,
       concat('fiscal_anual.', tabla_real, '. ', campo_real) AS ruta_oro_precarga,
       coalesce(valor_json, '') AS valor_json_precarga, coalesce(valor_oro, '') AS valor_oro_precarga, estado,
       coalesce(tipo_registro, '') AS tipo_registro, coalesce(idejecucionprecarga, '') AS idejecucionprecarga,
       coalesce(idejecucionnpsi, '') AS idejecucionnpsi
FROM run_files
JOIN gold_answers USING (archivo_json)
WHERE status = 'ENCONTRADO'
