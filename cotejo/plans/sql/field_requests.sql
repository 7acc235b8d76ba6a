-- The mapped fields, numbered, with the pivot column of their gold lookup and what makes it impossible.
WITH numbered AS (
    SELECT *, row_number() OVER () AS field_id, tipo_registro IS NOT DISTINCT FROM 'ADICIONAL' AS is_additional,
           CASE WHEN trim(clave_pivote, ' ') <> '' AND trim(valor_pivote, ' ') <> ''
                THEN lower('sat_' || clave_pivote) END AS pivot_column
    FROM map_fields
),
schemas AS (SELECT tabla, list(column_name) AS names FROM gold_columns GROUP BY tabla)
SELECT numbered.*,
       CASE WHEN names IS NULL THEN 'TABLA_NO_EXISTE'
            WHEN campo_real IS NULL OR NOT list_contains(names, lower(campo_real))
                OR NOT list_contains(names, pivot_column)
                 OR NOT (is_additional OR list_has_all(names, ['idejecucionprecarga', 'idejecucionnpsi']))
            THEN 'COLUMNA_NO_EXISTE' END AS gold_error
FROM numbered
LEFT JOIN schemas ON tabla = lower(tabla_real)
