SELECT concat('SELECT ', campo_real, CASE WHEN NOT is_additional THEN ', idEjecucionPrecarga, idEjecucionNPSI' END,
              ' FROM fiscal_anual.', tabla_real, ' WHERE RFC = ''', rfc, ''' AND Ejercicio = ', ejercicio,
              ' AND IdentificadorDeclaracion = ''', iddeclaracion, '''',
              CASE WHEN pivot_column IS NOT NULL THEN ' AND SAT_' || clave_pivote || ' = ''' || valor_pivote || '''' END
       ) AS statement,
       count(*) AS n_fields
FROM gold_answers
WHERE status <> 'ENCONTRADO' OR estado = 'DIFERENTE'
GROUP BY ALL
