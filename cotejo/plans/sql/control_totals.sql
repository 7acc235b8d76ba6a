WITH amounts AS (
    SELECT @integer(f.ejercicio) AS ejercicio, clave, iddeclaracion, true AS is_json, @amount(valor_json) AS amount
    FROM melt_period_fields f
    UNION ALL
    SELECT ejercicio, column_name[5:], iddeclaracion, false, @amount(value) FROM gold_cells WHERE tabla = 'gold_returns'
),
greatest_amounts AS (
    SELECT ejercicio, clave, iddeclaracion, is_json, max(amount) AS amount
    FROM amounts
    WHERE clave IN ('62004', '64001', '64006') AND ejercicio IS NOT NULL AND iddeclaracion IS NOT NULL
        AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT ejercicio, clave, count(*) FILTER (is_json) AS n_json, count(*) FILTER (NOT is_json) AS n_oro,
       coalesce(sum(amount) FILTER (is_json), 0) AS sum_json, coalesce(sum(amount) FILTER (NOT is_json), 0) AS sum_oro,
       sum_json - sum_oro AS difference
FROM greatest_amounts
GROUP BY ejercicio, clave
