WITH RECURSIVE operations AS (
    SELECT rfcdeclarante, numerooperacion,
           first(numerooperacionanterior ORDER BY fecha_carga DESC, numerooperacionanterior DESC NULLS LAST) AS link
    FROM silver_returns
    WHERE rfcdeclarante IS NOT NULL AND numerooperacion IS NOT NULL
    GROUP BY ALL
),
rooted AS (
    SELECT o.rfcdeclarante, o.numerooperacion, o.numerooperacion AS root_operation, 0 AS depth,
           CASE WHEN o.link IS NULL THEN 'COMPLETE' ELSE 'BROKEN' END AS status
    FROM operations o
    ANTI JOIN operations p ON p.rfcdeclarante = o.rfcdeclarante AND p.numerooperacion = o.link
    UNION ALL
    SELECT o.rfcdeclarante, o.numerooperacion, p.root_operation, p.depth + 1, p.status
    FROM operations o
    JOIN rooted p ON p.rfcdeclarante = o.rfcdeclarante AND p.numerooperacion = o.link
)
SELECT rfcdeclarante, numerooperacion, root_operation, depth, coalesce(status, 'CYCLE') AS status
FROM operations
LEFT JOIN rooted USING (rfcdeclarante, numerooperacion)
