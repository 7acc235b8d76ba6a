SELECT f.field_id, c.value, c.idejecucionprecarga, c.idejecucionnpsi, c.fecha_carga
FROM field_requests f
JOIN gold_cells c ON c.tabla = lower(f.tabla_real) AND c.column_name = lower(f.campo_real) AND c.rfc = f.rfc
    AND c.iddeclaracion = f.iddeclaracion AND c.ejercicio = @integer(f.ejercicio)
LEFT JOIN gold_cells p ON p.row_id = c.row_id AND p.column_name = f.pivot_column
WHERE f.gold_error IS NULL AND (f.pivot_column IS NULL OR p.value = f.valor_pivote)
