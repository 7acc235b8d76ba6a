WITH uses AS (
    SELECT clave_pivote, lower(tabla_origen) AS tabla, count(*) AS n_fields
    FROM map_fields
    WHERE clave_pivote IS NOT NULL AND tabla_origen <> 'NULL'
    GROUP BY ALL
),
origins AS (SELECT DISTINCT clave AS clave_pivote, lower(campo_origen) AS origin FROM map_fields)
SELECT clave_pivote, tabla, min(origin) FILTER (list_contains(names, origin)) AS clave_pivote_s,
       count(origin) AS n_origins, n_fields
FROM uses
LEFT JOIN origins USING (clave_pivote)
LEFT JOIN silver_schemas USING (tabla)
GROUP BY clave_pivote, tabla, n_fields
