WITH published AS (
    SELECT @integer(id_concepto) AS concept, campo_sat, count(*) AS n_fields, count(DISTINCT rfc) AS n_taxpayers
    FROM extract_document_fields
    GROUP BY ALL
),
listed AS (
    SELECT id_diccionario AS concept, nombre_columna AS campo_sat, count(*) AS n_entries
    FROM load_dictionary
    WHERE id_diccionario IS NOT NULL AND nombre_columna IS NOT NULL AND nombre_tabla IS NOT NULL
    GROUP BY ALL
)
SELECT concept, campo_sat,
       CASE WHEN n_entries IS NULL THEN 'UNMAPPED' WHEN n_fields IS NULL THEN 'UNUSED' ELSE 'USED' END AS status,
       coalesce(n_fields, 0) AS n_fields, coalesce(n_entries, 0) AS n_entries, coalesce(n_taxpayers, 0) AS n_taxpayers
FROM published
FULL JOIN listed USING (concept, campo_sat)
