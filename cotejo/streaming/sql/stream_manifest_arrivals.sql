SELECT archivo_json, id_ejecucion, fecha_carga AS listed_at, modified_at,
       CASE WHEN modified_at IS NULL THEN 'MISSING' WHEN modified_at < fecha_carga THEN 'STALE'
            WHEN modified_at <= fecha_carga + INTERVAL 24 HOUR THEN 'ON_TIME' ELSE 'LATE' END AS status
FROM naming_manifest_rows
LEFT JOIN json_files ON file_name = archivo_json
QUALIFY row_number() OVER (PARTITION BY archivo_json ORDER BY fecha_carga DESC, id_ejecucion DESC) = 1
