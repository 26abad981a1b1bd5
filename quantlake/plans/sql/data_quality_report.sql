SELECT batch_file,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE t IS NULL) AS BIGINT) AS n_bad_time,
       CAST(count(*) FILTER (WHERE t IS NOT NULL AND s IS NULL) AS BIGINT) AS n_bad_symbol,
       CAST(count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS BIGINT) AS n_null_price,
       CAST(count(*) FILTER (WHERE size IS NULL) AS BIGINT) AS n_null_size,
       CAST(count(*) - count(DISTINCT row_index) AS BIGINT) AS n_repeated
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
             THEN try_cast(CASE WHEN regexp_matches(event_time, '(Z|[+-]\d{2}:\d{2})$') THEN event_time ELSE event_time || 'Z' END
                           AS TIMESTAMPTZ) END AS t,
        nullif(upper(regexp_replace(symbol, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')), '') AS s
    FROM ticks
)
GROUP BY batch_file
