WITH links AS (
    SELECT DISTINCT iddeclaracion, @trimmed(valor_json) AS numerooperacion
    FROM melt_period_fields
    WHERE clave = '24006' AND iddeclaracion IS NOT NULL AND NOT @missing(valor_json)
)
SELECT *, count(*) OVER (PARTITION BY iddeclaracion) AS n_operations,
       count(*) OVER (PARTITION BY numerooperacion) AS n_declarations
FROM links
QUALIFY n_operations > 1 OR n_declarations > 1
