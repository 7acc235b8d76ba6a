SELECT @integer(id) AS id_diccionario, nullif(nombre_tabla, '') AS nombre_tabla,
       nullif(nombre_campo, '') AS nombre_columna, nullif(tabla_origen, '') AS tabla_origen,
       nullif(campo_origen, '') AS campo_origen, nullif(estado, '') AS estado,
       nullif(campo_anidado, '') AS campo_anidado
FROM field_dictionary
WHERE nombre_base_de_datos = 'fiscal_anual'
