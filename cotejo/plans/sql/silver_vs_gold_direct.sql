WITH rules AS (
    SELECT DISTINCT id_diccionario AS concept, lower(nombre_columna) AS gold_column,
           lower(campo_origen) AS silver_column
    FROM load_dictionary
    WHERE lower(nombre_tabla) = 'gold_returns' AND lower(tabla_origen) = 'silver_returns'
      AND gold_column IN (SELECT column_name FROM gold_columns WHERE tabla = 'gold_returns')
      AND silver_column IN (SELECT unnest(names) FROM silver_schemas WHERE tabla = 'silver_returns')
),
pairs AS (
    SELECT rules.*, @cleaned(g.cells ->> gold_column) AS curated, @cleaned(s.cells ->> silver_column) AS upstream
    FROM gold_rows g
    JOIN silver_rows s
      ON s.rfc = g.rfc AND s.numerooperacion = (g.cells ->> 'sat_24006') AND s.id_norm = @download(g.idejecucionnpsi)
    JOIN rules ON concept = @integer(s.tipoformulario)
    WHERE g.tabla = 'gold_returns' AND s.tabla = 'silver_returns'
)
SELECT concept, gold_column, silver_column, count(*) FILTER (estado = 'IGUAL') AS n_igual,
       count(*) FILTER (estado = 'DIFERENTE_FORMATO') AS n_formato,
       count(*) FILTER (estado = 'DIFERENTE') AS n_diferente
FROM (SELECT *, @verdict(curated, upstream) AS estado FROM pairs)
GROUP BY ALL
