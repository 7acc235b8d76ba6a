WITH chosen AS (
    SELECT field_id, first(value ORDER BY value NULLS FIRST) AS value FROM silver_candidates GROUP BY field_id
)
SELECT f.*, CASE WHEN silver_error IS NULL THEN c.value END AS valor_silver,
       coalesce(silver_error, CASE WHEN c.field_id IS NULL THEN 'NO_ENCONTRADO' ELSE 'ENCONTRADO' END) AS status
FROM silver_requests f
LEFT JOIN chosen c ON c.field_id = f.field_id
