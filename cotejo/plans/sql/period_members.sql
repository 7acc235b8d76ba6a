SELECT * EXCLUDE (period), unnest(json_keys(period)) AS name, unnest(json_extract(period, '$.*')) AS member
FROM published_periods
