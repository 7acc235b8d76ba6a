-- Every field, with is_item telling the fields of items from a declaration's own.
WITH elements AS (SELECT * EXCLUDE (member), unnest(json_extract(member, '$[*]')) AS element FROM period_members),
items AS (
    SELECT e.*, json_extract(element, '$.Campos[*]') AS listed,
           (SELECT min(k.clave_pivote) FROM pivot_keys k
            WHERE k.nombre_array = e.name AND @integer(k.id_concepto) = @integer(e.id_concepto)) AS clave_pivote
    FROM elements e
    WHERE name <> 'Campos'
),
item_entries AS (
    SELECT * EXCLUDE (element, listed),
           list_filter(listed, lambda entry: @trimmed(entry ->> 'Clave') = clave_pivote)[1] ->> 'Valor' AS valor_pivote,
           unnest(CASE WHEN (element ->> 'Campos') IS NULL THEN [element] ELSE listed END) AS element
    FROM items
),
fields AS (
    SELECT * EXCLUDE (element), element ->> 'Clave' AS clave, element ->> 'Valor' AS valor_json,
           'Campos_Directos' AS origen_campo, false AS is_item
    FROM elements
    WHERE name = 'Campos'
    UNION ALL BY NAME
    SELECT * EXCLUDE (member), name AS clave, member ->> '$' AS valor_json,
           CASE WHEN name = 'IdEstatusPago' THEN 'Metadato_SAT' ELSE 'CampoDirecto' END AS origen_campo,
           false AS is_item
    FROM period_members
    WHERE json_type(member) NOT IN ('NULL', 'ARRAY', 'OBJECT')
      AND (name = 'IdEstatusPago' OR NOT regexp_matches(lower(name), 'pago|declaracion'))
    UNION ALL BY NAME
    SELECT * EXCLUDE (element), element ->> 'Clave' AS clave, element ->> 'Valor' AS valor_json,
           name AS origen_campo, true AS is_item
    FROM item_entries
)
SELECT * EXCLUDE (name) FROM fields WHERE clave IS NOT NULL
