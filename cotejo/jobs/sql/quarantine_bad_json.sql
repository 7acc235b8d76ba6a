SELECT * EXCLUDE (json_text),
       CASE WHEN @trimmed(json_text) = '' THEN 'EMPTY' WHEN json_valid(json_text) THEN 'NOT_OBJECT'
            ELSE 'MALFORMED' END AS reason,
       json_text
FROM json_texts
WHERE json_text IS NOT NULL AND @object(json_text) IS NULL
