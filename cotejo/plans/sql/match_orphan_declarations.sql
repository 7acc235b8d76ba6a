WITH published AS (SELECT *, @integer(ejercicio) AS year FROM melt_period_fields),
stored AS (SELECT * FROM gold_cells WHERE tabla = 'gold_returns' AND starts_with(column_name, 'sat_')),
orphans AS (
    SELECT rfc, ejercicio, iddeclaracion,
           list(DISTINCT column_name || '=' || @trimmed(valor_json))
               FILTER (column_name IS NOT NULL AND @trimmed(valor_json) NOT IN ('', '0')) AS facts
    FROM published p
    LEFT JOIN gold_columns ON tabla = 'gold_returns' AND column_name = lower('sat_' || clave)
    WHERE NOT EXISTS (SELECT 1 FROM stored s
                      WHERE s.rfc = p.rfc AND s.ejercicio = year AND s.iddeclaracion = p.iddeclaracion)
    GROUP BY ALL
),
unclaimed AS (
    SELECT iddeclaracion AS gold_declaracion, rfc AS gold_rfc, ejercicio AS gold_ejercicio,
           list(DISTINCT column_name || '=' || @trimmed(value)) FILTER (@trimmed(value) NOT IN ('', '0')) AS gold_facts
    FROM stored s
    WHERE NOT EXISTS (SELECT 1 FROM published p
                      WHERE s.rfc = p.rfc AND s.ejercicio = year AND s.iddeclaracion = p.iddeclaracion)
    GROUP BY ALL
)
SELECT rfc, ejercicio, iddeclaracion, gold_declaracion, gold_rfc, gold_ejercicio,
       CASE WHEN gold_facts IS NOT NULL
            THEN len(list_intersect(facts, gold_facts)) / len(list_distinct(facts || gold_facts)) END AS similarity
FROM orphans
LEFT JOIN unclaimed ON 3 * len(list_intersect(facts, gold_facts)) >= len(facts) + len(gold_facts)
QUALIFY row_number() OVER (PARTITION BY rfc, ejercicio, iddeclaracion ORDER BY similarity DESC,
    gold_declaracion NULLS FIRST, gold_rfc NULLS FIRST, gold_ejercicio NULLS FIRST) = 1
