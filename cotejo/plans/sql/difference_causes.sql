SELECT clave,
       CASE WHEN @missing(a) THEN 'MISSING_JSON'
            WHEN @missing(b) THEN 'MISSING_GOLD'
            WHEN amount_json + amount_oro = 0 THEN 'SIGN'
            WHEN amount_json IN (amount_oro * 100, amount_oro * 1000)
                OR amount_oro IN (amount_json * 100, amount_json * 1000)
            THEN 'SCALE'
            WHEN abs(amount_json - amount_oro) <= 1 THEN 'ROUNDING'
            WHEN amount_json IS NOT NULL AND amount_oro IS NOT NULL THEN 'AMOUNT'
            WHEN regexp_matches(a, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND a[:10] = b[:10] THEN 'TIME_OF_DAY'
            WHEN lower(a) = lower(b) THEN 'CASE'
            ELSE 'OTHER' END AS cause,
       count(*) AS n_fields, count(DISTINCT iddeclaracion) AS n_declarations
FROM (SELECT *, @trimmed(valor_json) AS a, @trimmed(valor_oro) AS b FROM gold_differences)
GROUP BY ALL
