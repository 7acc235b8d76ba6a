WITH periods AS (
    SELECT archivo_json, iddeclaracion, row_number() OVER () AS period_id,
           json_extract(period, '$.Campos[*]') AS entries
    FROM published_periods
),
violations AS (
    SELECT archivo_json, 'UNREADABLE' AS rule FROM read_json_documents WHERE NOT readable
    UNION ALL
    SELECT archivo_json, 'NAME_MISMATCH' FROM read_json_documents
    WHERE readable AND archivo_json IS DISTINCT FROM rfc || '-' || ejercicio || '.json'
    UNION ALL
    SELECT archivo_json, 'BAD_CONCEPT_ID' FROM published_concepts
    WHERE NOT regexp_full_match(coalesce(id_concepto, ''), '[0-9]{4}')
    UNION ALL
    SELECT archivo_json, 'NO_DECLARATION_ID' FROM periods WHERE coalesce(iddeclaracion, '') = ''
    UNION ALL
    SELECT archivo_json, 'NO_OPERATION' FROM periods
    WHERE len(list_filter(entries, lambda entry: (entry ->> 'Clave') = '24006' AND (entry ->> 'Valor') IS NOT NULL)) = 0
    UNION ALL
    SELECT archivo_json, 'REPEATED_KEY'
    FROM (SELECT archivo_json, period_id, unnest(entries) ->> 'Clave' AS clave FROM periods)
    GROUP BY archivo_json, period_id, clave
    HAVING count(clave) > 1
)
SELECT archivo_json, rule, count(*) AS n_violations FROM violations GROUP BY ALL
