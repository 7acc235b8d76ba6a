WITH misses AS (
    SELECT archivo_json, iddeclaracion, rfc, numerooperacion, id_norm, id_concepto, valor_pivote,
           lower(tabla_origen) AS tabla_origen, count(*) AS n_fields
    FROM silver_lookup
    WHERE status = 'NO_ENCONTRADO'
    GROUP BY ALL
)
SELECT m.*,
       CASE WHEN count(m.rfc || m.numerooperacion || m.id_norm) = 0 THEN 'INCOMPLETE_KEY'
            WHEN count(s.tabla) = 0 THEN 'OPERATION'
            WHEN count(*) FILTER (s.id_norm = m.id_norm) = 0 THEN 'DOWNLOAD'
            WHEN count(*) FILTER (s.id_norm = m.id_norm
                                  AND (s.tabla = 'silver_taxpayers' OR s.tipoformulario = m.id_concepto)) = 0
            THEN 'FORM_TYPE'
            ELSE 'PIVOT' END AS cause
FROM misses m
LEFT JOIN silver_rows s ON s.tabla = m.tabla_origen AND s.rfc = m.rfc AND s.numerooperacion = m.numerooperacion
GROUP BY ALL
