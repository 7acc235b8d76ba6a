WITH cutoff AS (SELECT max(modified_at) - INTERVAL 90 DAY FROM json_files),
earlier_values AS (
    SELECT field_id, first(value ORDER BY value NULLS FIRST) AS value, true AS was_found
    FROM gold_candidates
    WHERE fecha_carga <= (FROM cutoff)
    GROUP BY field_id
),
earlier AS (
    SELECT archivo_json,
           bool_or(iddeclaracion IN (SELECT iddeclaracion FROM gold_rows
                                     WHERE fecha_carga > (FROM cutoff))) AS reloaded,
           count(*) FILTER (was_found AND @verdict(valor_json, value) = 'DIFERENTE') AS different,
           count(*) FILTER (was_found IS NULL AND gold_error IS NULL) AS not_found
    FROM field_requests
    LEFT JOIN earlier_values USING (field_id)
    GROUP BY archivo_json
)
SELECT archivo_json, NOT is_old OR coalesce(reloaded, false) AS changed,
       CASE WHEN is_old THEN coalesce(different, 0) END AS n_diferente_before,
       CASE WHEN is_old THEN coalesce(not_found, 0) END AS n_not_found_before, n_diferente, n_not_found
FROM (SELECT *, modified_at <= (FROM cutoff) AS is_old FROM stream_validate_documents)
LEFT JOIN earlier USING (archivo_json)
