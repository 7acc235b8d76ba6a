SELECT f.field_id, s.cells ->> lower(f.campo_origen) AS value,
       CASE WHEN silver_error IS NOT NULL THEN s.cells END AS cells
FROM silver_requests f
JOIN silver_rows s
  ON s.tabla = lower(f.tabla_origen) AND s.rfc = f.rfc AND s.numerooperacion = f.numerooperacion
      AND s.id_norm = f.id_norm
WHERE (s.tabla = 'silver_taxpayers' OR s.tipoformulario = f.id_concepto)
  AND (clave_pivote_s IS NULL OR coalesce(valor_pivote, 'null') = 'null' OR (s.cells ->> clave_pivote_s) = valor_pivote)
