WITH classified AS (
    SELECT clave, valor_json, @trimmed(valor_json) AS bare,
           CASE WHEN @missing(valor_json) THEN 'MISSING'
                WHEN regexp_matches(bare, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'DATE'
                WHEN lower(bare) IN ('true', 'false') THEN 'BOOLEAN'
                WHEN regexp_full_match(bare, '[+-]?[0-9]+') THEN 'INTEGER'
                WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'NUMBER'
                ELSE 'TEXT' END AS pattern
    FROM published_fields
)
SELECT clave, pattern, count(*) AS n_fields, count(*) FILTER (bare <> valor_json) AS n_padded,
       count(*) / sum(count(*)) OVER (PARTITION BY clave) AS share
FROM classified
GROUP BY clave, pattern
