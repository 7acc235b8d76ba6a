WITH loads AS (SELECT *, row_number() OVER () AS row_id, @download(idejecucionnpsi) AS id_norm FROM gold_returns),
sources AS (
    SELECT rfcdeclarante, numerooperacion, fecha_carga AS arrived, @download(id_ejecucion) AS download
    FROM silver_returns
    WHERE id_ejecucion IS NOT NULL
)
SELECT rfc, identificadordeclaracion, sat_24006, fecha_carga, id_norm,
       last(download ORDER BY arrived, download) FILTER (arrived <= fecha_carga) AS expected_id,
       last(download ORDER BY arrived, download) AS latest_id,
       CASE WHEN count(*) FILTER (download = id_norm) = 0 THEN 'NO_SOURCE'
            WHEN expected_id IS DISTINCT FROM id_norm THEN 'WRONG_DOWNLOAD'
            WHEN latest_id <> id_norm THEN 'OUTDATED' ELSE 'CURRENT' END AS status
FROM loads
LEFT JOIN sources ON rfcdeclarante = rfc AND numerooperacion = sat_24006
GROUP BY row_id, rfc, identificadordeclaracion, sat_24006, fecha_carga, id_norm
