-- The flattened losses, with the number and the JSON text of the source row.
WITH parsed AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id, @object(perdidas) AS root FROM silver_losses),
members AS (SELECT row_id, unnest(json_keys(root)) AS name, unnest(json_extract(root, '$.*')) AS loss FROM parsed),
numbered AS (SELECT * FROM members WHERE regexp_full_match(lower(name), 'fila[0-9]+') AND json_type(loss) = 'OBJECT')
SELECT row_id, perdidas, root IS NOT NULL AS is_object,
       rfcdeclarante, numerooperacion, id_ejecucion, @download(id_ejecucion) AS id_norm, tipoformulario, fecha_carga,
       TRY_CAST(name[5:] AS INTEGER) AS fila, loss ->> 'anioPerdida' AS anioperdida,
       loss ->> 'montoOriginal' AS montooriginal, loss ->> 'montoAplicado' AS montoaplicado,
       loss ->> 'remanente' AS remanente, loss ->> 'factor' AS factor
FROM parsed
LEFT JOIN numbered USING (row_id)
