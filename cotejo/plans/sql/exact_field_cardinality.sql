SELECT clave, count(*) AS n_fields, count(DISTINCT valor_json) AS n_values, count(DISTINCT rfc) AS n_taxpayers
FROM published_fields
GROUP BY clave
