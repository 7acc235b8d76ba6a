WITH sightings AS (
    SELECT 'gold' AS place, identificadordeclaracion AS iddeclaracion, rfc, sat_24006 AS operation FROM gold_returns
    UNION
    SELECT 'manifest', identificadordeclaracion, NULL, NULL FROM run_manifest
    UNION
    SELECT 'json', iddeclaracion, rfc, CASE WHEN clave = '24006' THEN valor_json END FROM melt_period_fields
)
SELECT iddeclaracion, count(numerooperacion) > 0 AS in_silver, bool_or(place = 'gold') AS in_gold,
       bool_or(place = 'manifest') AS in_manifest, bool_or(place = 'json') AS in_json
FROM sightings
LEFT JOIN silver_returns ON rfcdeclarante = rfc AND numerooperacion = operation
WHERE iddeclaracion IS NOT NULL
GROUP BY iddeclaracion
HAVING NOT (in_silver AND in_gold AND in_manifest AND in_json)
