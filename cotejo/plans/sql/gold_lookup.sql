SELECT archivo_json, rfc, ejercicio, id_concepto, iddeclaracion, clave, origen_campo, clave_pivote, valor_pivote,
       tipo_registro, tabla_real, campo_real, valor_json, valor_oro, idejecucionprecarga, idejecucionnpsi, status
FROM gold_answers
