SELECT *, @amount(valor_json) AS amount_json, @amount(valor_oro) AS amount_oro
FROM compare_json_gold
WHERE estado = 'DIFERENTE'
