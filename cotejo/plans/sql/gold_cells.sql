SELECT * EXCLUDE (cells), unnest(json_keys(cells)) AS column_name, unnest(json_extract_string(cells, '$.*')) AS value
FROM gold_rows
