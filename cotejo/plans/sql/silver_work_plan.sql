SELECT tabla, string_agg(DISTINCT json_col, ',' ORDER BY json_col) AS json_cols, count(DISTINCT id_norm) AS n_ids,
       count(DISTINCT rfc) AS n_rfcs, count(DISTINCT numerooperacion) AS n_operations,
       count(DISTINCT (rfc, numerooperacion, id_norm)) AS n_keys
FROM nested_requests
GROUP BY tabla
