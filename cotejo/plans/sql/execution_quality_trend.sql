SELECT id_ejecucion, started_at, n_rows AS n_compared, n_diferente, n_diferente / n_rows AS rate,
       sum(n_diferente) OVER earlier / sum(n_rows) OVER earlier AS baseline,
       coalesce(rate > 1.5 * baseline, false) AS alert
FROM report_figures
JOIN execution_starts USING (id_ejecucion)
WINDOW earlier AS (ORDER BY started_at, id_ejecucion ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
