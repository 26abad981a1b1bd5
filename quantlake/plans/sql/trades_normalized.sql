SELECT
    batch_file,
    row_index,
    CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
         THEN timezone('UTC', try_cast(
             CASE WHEN regexp_matches(event_time, '(Z|[+-]\d{2}:\d{2})$') THEN event_time ELSE event_time || 'Z' END
             AS TIMESTAMPTZ))
    END AS event_time,
    nullif(upper(regexp_replace(symbol, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')), '') AS symbol,
    CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
    CAST(size AS DOUBLE) AS size
FROM ticks
