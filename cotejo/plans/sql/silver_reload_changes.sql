WITH downloads AS (
    SELECT rfcdeclarante, numerooperacion, id_norm, max(fecha_carga) AS loaded_at,
           min(COLUMNS(* EXCLUDE (rfcdeclarante, numerooperacion, id_ejecucion, id_norm, tipoformulario, fecha_carga,
                                  ejercicio, tipodeclaracion, fechapresentacion, numerooperacionanterior,
                                  observaciones)))
    FROM flatten_silver_returns
    WHERE (rfcdeclarante || numerooperacion || id_norm) IS NOT NULL
    GROUP BY ALL
),
cells AS (
    UNPIVOT downloads ON COLUMNS(* EXCLUDE (rfcdeclarante, numerooperacion, id_norm, loaded_at))
    INTO NAME column_name VALUE new_value
),
steps AS (
    SELECT rfcdeclarante, numerooperacion, id_norm, column_name, lag(id_norm) OVER history AS previous_id,
           lag(new_value) OVER history AS old_value, new_value
    FROM cells
    WINDOW history AS (PARTITION BY rfcdeclarante, numerooperacion, column_name ORDER BY loaded_at, id_norm)
)
SELECT * FROM steps WHERE old_value IS NOT NULL AND @verdict(old_value, new_value) = 'DIFERENTE'
