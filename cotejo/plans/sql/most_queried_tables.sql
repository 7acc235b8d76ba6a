WITH lookups AS (
    SELECT 'ORO' AS layer, lower(tabla_real) AS tabla FROM map_fields
    UNION ALL
    SELECT 'SILVER', lower(tabla_origen) FROM map_fields WHERE tabla_origen <> 'NULL' AND campo_origen <> 'NULL'
)
SELECT layer, (row_number() OVER (PARTITION BY layer ORDER BY count(*) DESC, tabla))::INTEGER AS position, tabla,
       count(*) AS n_lookups, count(*) / sum(count(*)) OVER (PARTITION BY layer) AS share
FROM lookups
GROUP BY layer, tabla
QUALIFY position <= 3 AND n_lookups > 5
