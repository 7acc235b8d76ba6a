WITH evidence AS (
    SELECT DISTINCT clave, iddeclaracion, @trimmed(valor_json) AS published
    FROM unmapped_fields
    WHERE published NOT IN ('', '0') AND iddeclaracion IN (SELECT identificadordeclaracion FROM gold_returns)
),
stored AS (
    SELECT DISTINCT iddeclaracion, column_name, @trimmed(value) AS published
    FROM gold_cells
    JOIN gold_columns USING (tabla, column_name)
    WHERE tabla = 'gold_returns' AND is_value
)
SELECT clave, column_name AS gold_column, n_evidence, count(*) AS n_agree, count(*) / n_evidence AS confidence
FROM (SELECT *, count(*) OVER (PARTITION BY clave) AS n_evidence FROM evidence)
JOIN stored USING (iddeclaracion, published)
GROUP BY clave, column_name, n_evidence
QUALIFY row_number() OVER (PARTITION BY clave ORDER BY count(*) DESC, column_name) = 1 AND confidence >= 0.8
