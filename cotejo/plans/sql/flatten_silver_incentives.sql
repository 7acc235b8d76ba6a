WITH parsed AS (SELECT *, @object(anexo) AS root FROM silver_incentives),
incentives AS (SELECT *, unnest(@elements(root -> '$.estimulos')) AS incentive FROM parsed),
applications AS (SELECT *, unnest(@elements(incentive -> '$.aplicaciones')) AS application FROM incentives),
payments AS (SELECT *, unnest(@elements(root -> '$.pagosExtranjero')) AS payment FROM applications)
SELECT rfcdeclarante, numerooperacion, id_ejecucion, @download(id_ejecucion) AS id_norm, tipoformulario, fecha_carga,
       incentive ->> 'claveEstimulo' AS claveestimulo, incentive ->> 'autorizado' AS autorizado,
       incentive ->> 'acreditado' AS acreditado, application ->> 'mes' AS mes, application ->> 'importe' AS importe,
       payment ->> 'pais' AS pais, payment ->> 'ingresoExterior' AS ingresoexterior,
       payment ->> 'impuestoExterior' AS impuestoexterior
FROM payments
