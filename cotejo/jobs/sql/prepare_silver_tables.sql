WITH sizes AS (
    SELECT tabla, count(*) AS n_rows, count(DISTINCT (rfc, numerooperacion, id_norm)) AS n_keys
    FROM silver_rows
    SEMI JOIN nested_requests USING (tabla, rfc, numerooperacion, id_norm)
    GROUP BY tabla
)
SELECT tabla,
       CASE WHEN tabla IN (SELECT tabla FROM silver_schemas) THEN 'ok'
            WHEN tabla IN (SELECT tabla FROM gold_columns) THEN 'faltan_llaves'
            ELSE 'tabla_inexistente' END AS status,
       coalesce(n_rows, 0) AS n_rows, coalesce(n_keys, 0) AS n_keys
FROM (SELECT tabla FROM silver_work_plan)
LEFT JOIN sizes USING (tabla)
