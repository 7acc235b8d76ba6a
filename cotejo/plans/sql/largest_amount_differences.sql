WITH differences AS (
    SELECT DISTINCT clave, rfc, iddeclaracion, valor_pivote, amount_json, amount_oro,
           amount_json - amount_oro AS difference
    FROM gold_differences
    WHERE difference IS NOT NULL
)
SELECT *, (rank() OVER (PARTITION BY clave ORDER BY abs(difference) DESC))::INTEGER AS position
FROM differences
QUALIFY position <= 20
