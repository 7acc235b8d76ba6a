-- The rows of all gold tables, each with its columns as text in the object "cells".
WITH stacked AS (
    SELECT 'gold_returns' AS tabla, to_json(t) AS cells FROM (SELECT COLUMNS(*)::VARCHAR FROM gold_returns) t
    UNION ALL SELECT 'gold_losses', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM gold_losses) t
    UNION ALL SELECT 'gold_incentives', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM gold_incentives) t
    UNION ALL SELECT 'gold_taxpayers', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM gold_taxpayers) t
)
SELECT row_number() OVER () AS row_id, tabla, cells ->> 'rfc' AS rfc, (cells ->> 'ejercicio')::INTEGER AS ejercicio,
       cells ->> 'identificadordeclaracion' AS iddeclaracion, cells ->> 'idejecucionprecarga' AS idejecucionprecarga,
       cells ->> 'idejecucionnpsi' AS idejecucionnpsi, (cells ->> 'fecha_carga')::TIMESTAMP AS fecha_carga, cells
FROM stacked
