WITH audited AS (
    SELECT status, campo_origen, lower(tabla_origen) AS tabla,
           CASE WHEN a.valor_pivote <> 'null' THEN clave_pivote_s END AS pivot_column,
           coalesce('''' || regexp_replace(COLUMNS('^(rfc|numerooperacion|id_norm|id_concepto|valor_pivote)$'),
                                           '[''\\]', '\\\0', 'g') || '''', 'NULL')
    FROM silver_answers a
    WHERE status <> 'VALOR_SOLO_EN_PRECARGA'
      AND (status <> 'ENCONTRADO'
           OR NOT (@missing(valor_silver) AND @missing(valor_json))
              AND @verdict(valor_silver, valor_json) = 'DIFERENTE')
)
SELECT concat('SELECT ', campo_origen, ' FROM flat_', tabla, ' WHERE rfcdeclarante = ', rfc,
              ' AND numerooperacion = ', numerooperacion, ' AND id_norm = ', id_norm,
              CASE WHEN tabla <> 'silver_taxpayers' THEN ' AND tipoformulario = ' || id_concepto END,
              ' AND ' || pivot_column || ' = ' || valor_pivote) AS statement,
       status, count(*) AS n_fields
FROM audited
GROUP BY ALL
