WITH named AS (
    SELECT DISTINCT iddeclaracion, lower(tabla_real) AS tabla
    FROM map_fields
    WHERE tipo_registro = 'ORIGINAL' AND iddeclaracion IS NOT NULL
),
pairs AS (
    SELECT DISTINCT iddeclaracion, idejecucionprecarga, idejecucionnpsi
    FROM named
    JOIN gold_rows USING (iddeclaracion, tabla)
    WHERE tabla <> 'gold_taxpayers'
),
chosen AS (
    SELECT *, count(*) OVER (PARTITION BY iddeclaracion) AS n_pairs
    FROM pairs
    QUALIFY row_number() OVER (PARTITION BY iddeclaracion ORDER BY idejecucionnpsi NULLS LAST,
        idejecucionprecarga NULLS LAST) = 1
)
SELECT DISTINCT iddeclaracion, idejecucionprecarga, idejecucionnpsi, coalesce(n_pairs, 0) AS n_pairs
FROM named
LEFT JOIN chosen USING (iddeclaracion)
