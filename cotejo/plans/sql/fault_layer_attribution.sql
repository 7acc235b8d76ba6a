WITH cleaned AS (
    SELECT archivo_json, rfc, iddeclaracion, id_concepto, clave, valor_pivote, @cleaned(valor_silver) AS valor_silver,
           @cleaned(valor_oro) AS valor_oro, @cleaned(valor_json) AS valor_json
    FROM traced_fields
    WHERE status = 'ENCONTRADO' AND silver_status = 'ENCONTRADO'
),
judged AS (
    SELECT *, [@verdict(valor_silver, valor_oro) <> 'DIFERENTE', @verdict(valor_silver, valor_json) <> 'DIFERENTE',
               @verdict(valor_oro, valor_json) <> 'DIFERENTE'] AS agreeing
    FROM cleaned
)
SELECT * EXCLUDE (agreeing),
       CASE agreeing WHEN [true, false, false] THEN 'JSON' WHEN [false, true, false] THEN 'ORO'
            WHEN [false, false, true] THEN 'SILVER' ELSE 'UNCLEAR' END AS odd_layer
FROM judged
WHERE list_contains(agreeing, false)
