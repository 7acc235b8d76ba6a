WITH present AS (
    SELECT id_concepto, @integer(id_concepto) AS concept, count(DISTINCT archivo_json) AS n_files,
           sum(len(json_extract(c.concept, '$.Periodos[*]')))::BIGINT AS n_periods
    FROM published_concepts c
    GROUP BY id_concepto
)
SELECT *, EXISTS (SELECT 1 FROM load_dictionary WHERE id_diccionario = concept) AS in_dictionary,
       (SELECT count(*) FROM pivot_keys k WHERE @integer(k.id_concepto) = concept) AS n_pivots
FROM present
