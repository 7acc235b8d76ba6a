WITH parsed AS (SELECT *, @object(determinacion) AS d, @object(ingresos) AS i FROM silver_returns)
SELECT rfcdeclarante, numerooperacion, id_ejecucion, @download(id_ejecucion) AS id_norm, tipoformulario, fecha_carga,
       ejercicio, tipodeclaracion, fechapresentacion, numerooperacionanterior, observaciones,
       d ->> '$.Ejercicio' AS ejercicio_1_1, d ->> '$.dictamen' AS dictamen, d ->> '$.utilidadFiscal' AS utilidadfiscal,
       d ->> '$.coeficiente' AS coeficiente, d ->> '$.total' AS total, d ->> '$.ajusteInflacion' AS ajusteinflacion,
       d ->> '$.isr.causado' AS causado, d ->> '$.isr.retenido' AS retenido, d ->> '$.isr.total' AS total_2,
       i ->> '$.intereses' AS intereses, i ->> '$.total' AS total_2_1, i ->> '$.ventas.nacionales' AS nacionales,
       i ->> '$.ventas.extranjeras' AS extranjeras, i ->> '$.deducciones.sueldos' AS sueldos,
       i ->> '$.deducciones.compras' AS compras, i ->> '$.deducciones.activos.inversiones' AS inversiones
FROM parsed
