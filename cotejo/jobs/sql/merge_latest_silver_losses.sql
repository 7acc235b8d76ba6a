SELECT rfcdeclarante, numerooperacion, id_norm, fecha_carga, fila, anioperdida, montooriginal, montoaplicado,
       remanente, factor
FROM loss_rows
WHERE is_object AND (rfcdeclarante || numerooperacion || id_ejecucion) IS NOT NULL
QUALIFY fila IS NOT NULL AND 1 = rank() OVER (
    PARTITION BY rfcdeclarante, numerooperacion ORDER BY fecha_carga DESC, id_norm DESC, perdidas DESC, row_id)
