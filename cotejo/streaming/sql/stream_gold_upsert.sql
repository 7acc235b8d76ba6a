SELECT rfc, ejercicio, identificadordeclaracion, fecha_carga, idejecucionprecarga, idejecucionnpsi, idestatuspago,
       sat_24006, sat_62004, sat_64006,
       count(DISTINCT fecha_carga) OVER (PARTITION BY rfc, ejercicio, identificadordeclaracion) AS n_loads
FROM gold_returns
WHERE rfc IS NOT NULL AND ejercicio IS NOT NULL AND identificadordeclaracion IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY rfc, ejercicio, identificadordeclaracion
    ORDER BY fecha_carga DESC, idejecucionprecarga DESC NULLS LAST, idejecucionnpsi DESC NULLS LAST,
             idestatuspago DESC NULLS LAST, sat_24006 DESC NULLS LAST, sat_62004 DESC NULLS LAST,
             sat_64006 DESC NULLS LAST)
