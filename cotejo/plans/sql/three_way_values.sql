SELECT archivo_json, rfc, ejercicio, iddeclaracion, valor_pivote,
       concat(tabla_origen, '.', campo_origen) AS ruta_silver_descarga,
       concat(tabla_completa, '.', campo_real) AS ruta_oro_precarga,
       concat(id_concepto, '.', clave) AS ruta_json_precarga,
       CASE silver_status WHEN 'ENCONTRADO' THEN @cleaned(valor_silver) WHEN 'NO_ENCONTRADO' THEN 'Sin resultados'
            WHEN 'VALOR_SOLO_EN_PRECARGA' THEN silver_status
                ELSE 'ERROR: ' || ruta_silver_descarga END AS valor_silver_descarga,
       CASE status WHEN 'ENCONTRADO' THEN @cleaned(valor_oro) WHEN 'NO_ENCONTRADO' THEN 'Sin resultados'
            ELSE 'ERROR: ' || ruta_oro_precarga END AS valor_oro_precarga,
       coalesce(valor_json, 'NULL') AS valor_json_precarga,
       coalesce(tipo_registro, 'ORIGINAL') AS tipo_registro,
       CASE status WHEN 'ENCONTRADO' THEN coalesce(idejecucionprecarga, '') WHEN 'NO_ENCONTRADO' THEN 'NO_DISPONIBLE'
            ELSE 'ERROR' END AS idejecucionprecarga,
       CASE status WHEN 'ENCONTRADO' THEN coalesce(idejecucionnpsi, '') WHEN 'NO_ENCONTRADO' THEN 'NO_DISPONIBLE'
            ELSE 'ERROR' END AS idejecucionnpsi
FROM traced_fields
