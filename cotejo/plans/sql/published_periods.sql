SELECT *, period ->> 'IdDeclaracion' AS iddeclaracion
FROM (SELECT * EXCLUDE (concept), unnest(json_extract(concept, '$.Periodos[*]')) AS period FROM published_concepts)
WHERE json_type(period) = 'OBJECT'
