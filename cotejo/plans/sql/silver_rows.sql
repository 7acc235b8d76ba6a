-- The rows of all flattened silver tables, each with its columns as text in the object "cells".
WITH stacked AS (
    SELECT 'silver_returns' AS tabla, to_json(t) AS cells
    FROM (SELECT COLUMNS(*)::VARCHAR FROM flatten_silver_returns) t
    UNION ALL SELECT 'silver_losses', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM flatten_silver_losses) t
    UNION ALL SELECT 'silver_incentives', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM flatten_silver_incentives) t
    UNION ALL SELECT 'silver_taxpayers', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM flatten_silver_taxpayers) t
)
SELECT tabla, cells ->> 'rfcdeclarante' AS rfc, cells ->> 'numerooperacion' AS numerooperacion,
       cells ->> 'id_norm' AS id_norm, cells ->> 'tipoformulario' AS tipoformulario, cells
FROM stacked
