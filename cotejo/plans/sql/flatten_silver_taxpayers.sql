WITH regimes AS (
    SELECT *, unnest(CASE WHEN len(regimenes) > 0 THEN regimenes ELSE [NULL] END) AS regime FROM silver_taxpayers
)
SELECT rfcdeclarante, numerooperacion, id_ejecucion, @download(id_ejecucion) AS id_norm, fecha_carga, razonsocial,
       domicilio.calle, domicilio.codigopostal, domicilio.localidad.municipio, domicilio.localidad.entidad,
       regime.regimen, regime.desde,
       unnest(CASE WHEN len(regime.obligaciones) > 0 THEN regime.obligaciones ELSE [NULL] END) AS obligaciones
FROM regimes
