WITH pivots AS (SELECT unnest(['0412001', '253016', 'AMC11C', '0417001', '0424001', '901734']) AS clave_pivote),
sightings AS (
    SELECT rfc, @integer(f.ejercicio) AS ejercicio, iddeclaracion, clave_pivote, valor_pivote, 'ONLY_JSON' AS side
    FROM melt_nested_arrays f
    JOIN pivots USING (clave_pivote)
    UNION
    SELECT rfc, ejercicio, iddeclaracion, clave_pivote, value, 'ONLY_GOLD'
    FROM gold_cells
    JOIN pivots ON column_name = lower('sat_' || clave_pivote)
),
items AS (
    SELECT rfc, ejercicio, iddeclaracion, clave_pivote, valor_pivote, CASE WHEN count(*) = 1 THEN min(side) END AS side
    FROM sightings
    WHERE (rfc || ejercicio || iddeclaracion || valor_pivote) IS NOT NULL
    GROUP BY ALL
)
SELECT *, count(*) FILTER (side IS NULL) OVER (PARTITION BY rfc, ejercicio, iddeclaracion, clave_pivote) AS n_shared
FROM items
QUALIFY side IS NOT NULL
