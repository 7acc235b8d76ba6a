SELECT 'silver_returns.determinacion' AS source, rfcdeclarante, numerooperacion, id_ejecucion, fecha_carga,
       determinacion AS json_text
FROM silver_returns
UNION ALL
SELECT 'silver_returns.ingresos', rfcdeclarante, numerooperacion, id_ejecucion, fecha_carga, ingresos
FROM silver_returns
UNION ALL
SELECT 'silver_losses.perdidas', rfcdeclarante, numerooperacion, id_ejecucion, fecha_carga, perdidas
FROM silver_losses
UNION ALL
SELECT 'silver_incentives.anexo', rfcdeclarante, numerooperacion, id_ejecucion, fecha_carga, anexo
FROM silver_incentives
UNION ALL
SELECT 'silver_taxpayers.estructura', rfcdeclarante, numerooperacion, id_ejecucion, fecha_carga, estructura
FROM silver_taxpayers
