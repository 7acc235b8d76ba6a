SELECT tabla, column_name, count(row_id) AS n_rows, count(row_id) - count(value) AS n_null,
       count(value) FILTER (@missing(value)) AS n_placeholder,
       count(DISTINCT @trimmed(value)) FILTER (NOT @missing(value)) AS n_distinct,
       max(length(value))::INTEGER AS max_length
FROM gold_columns
LEFT JOIN gold_cells USING (tabla, column_name)
WHERE column_name <> 'fecha_carga'
GROUP BY ALL
