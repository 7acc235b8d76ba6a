-- Each mapped field with its gold lookup and, if that found a row, the verdict.
WITH chosen AS (
    SELECT * FROM gold_candidates
    QUALIFY row_number() OVER (PARTITION BY field_id ORDER BY value NULLS FIRST, idejecucionprecarga NULLS FIRST,
                               idejecucionnpsi NULLS FIRST) = 1
)
SELECT f.*, c.value AS valor_oro,
       CASE WHEN NOT is_additional THEN c.idejecucionprecarga END AS idejecucionprecarga,
       CASE WHEN NOT is_additional THEN c.idejecucionnpsi END AS idejecucionnpsi,
       coalesce(gold_error, CASE WHEN c.field_id IS NULL THEN 'NO_ENCONTRADO' ELSE 'ENCONTRADO' END) AS status,
       CASE WHEN c.field_id IS NOT NULL THEN @verdict(valor_json, c.value) END AS estado
FROM field_requests f
LEFT JOIN chosen c ON c.field_id = f.field_id
