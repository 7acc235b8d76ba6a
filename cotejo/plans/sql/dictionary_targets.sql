SELECT *, CASE WHEN estado = 'ADICIONAL' THEN string_split(nombre_tabla, '.')[1] ELSE nombre_tabla END AS tabla_real,
       CASE WHEN estado = 'ADICIONAL' THEN string_split(nombre_tabla, '.')[2] ELSE nombre_columna END AS campo_real
FROM load_dictionary
