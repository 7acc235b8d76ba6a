SELECT *, rfc || '-' || ejercicio || '.json' AS archivo_json
FROM run_manifest
WHERE rfc IS NOT NULL AND ejercicio IS NOT NULL AND @trimmed(id_ejecucion) <> ''
