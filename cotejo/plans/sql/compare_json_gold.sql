SELECT archivo_json, rfc, ejercicio, id_concepto, iddeclaracion, clave, origen_campo, clave_pivote, valor_pivote,
       tipo_registro, tabla_real, campo_real, valor_json, valor_oro,
       CASE WHEN (valor_json IS NULL) = (valor_oro IS NULL) THEN estado
            WHEN abs(coalesce(@numeral(valor_json), @numeral(valor_oro))) < 1e-10 THEN 'DIFERENTE_FORMATO'
            ELSE 'DIFERENTE' END AS estado_query,
       estado
FROM gold_answers
WHERE status = 'ENCONTRADO'
