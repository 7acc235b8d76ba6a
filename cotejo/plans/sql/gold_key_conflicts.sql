WITH pivoted AS (
    SELECT row_id,
           CASE tabla
               WHEN 'gold_losses'
                   THEN concat(cells ->> 'sat_0412001', '|', cells ->> 'sat_253016', '|', cells ->> 'sat_amc11c')
               WHEN 'gold_incentives'
                   THEN concat(cells ->> 'sat_0417001', '|', cells ->> 'sat_0424001', '|', cells ->> 'sat_901734')
               ELSE '' END AS pivots
    FROM gold_rows
    WHERE rfc IS NOT NULL AND ejercicio IS NOT NULL AND iddeclaracion IS NOT NULL
)
SELECT tabla, rfc, ejercicio, iddeclaracion AS identificadordeclaracion, pivots, column_name, count(*) AS n_rows,
       count(DISTINCT [value]) AS n_values, min(value) AS least_value, max(value) AS greatest_value
FROM gold_cells
JOIN pivoted USING (row_id)
JOIN gold_columns USING (tabla, column_name)
WHERE is_value
  AND column_name NOT IN ('sat_0412001', 'sat_253016', 'sat_amc11c', 'sat_0417001', 'sat_0424001', 'sat_901734')
GROUP BY ALL
HAVING n_values > 1
