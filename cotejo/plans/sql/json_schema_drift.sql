WITH presence AS (
    SELECT source, path, date_trunc('month', fecha_carga)::DATE AS month, count(DISTINCT text_id) AS n_rows
    FROM json_nodes
    GROUP BY ALL
),
history AS (
    SELECT source, path, month, n_rows, lag(n_rows) OVER in_time AS n_before, row_number() OVER in_time AS month_number
    FROM (SELECT DISTINCT source, path FROM presence)
    JOIN (SELECT DISTINCT source, month FROM presence) USING (source)
    LEFT JOIN presence USING (source, path, month)
    WINDOW in_time AS (PARTITION BY source, path ORDER BY month)
)
SELECT source, path, month, CASE WHEN n_rows IS NULL THEN 'REMOVED' ELSE 'ADDED' END AS change,
       coalesce(n_rows, n_before) AS n_rows
FROM history h
WHERE month_number > 1 AND (h.n_rows IS NULL) <> (n_before IS NULL)
