SELECT DISTINCT lower(tabla_origen) AS tabla, lower(campo_anidado) AS json_col, rfc, numerooperacion,
       @download(idejecucionnpsi) AS id_norm
FROM map_fields
JOIN declaration_execution_ids USING (iddeclaracion)
WHERE (tabla_origen || campo_anidado || idejecucionnpsi || rfc || numerooperacion) IS NOT NULL
