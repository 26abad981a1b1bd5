SELECT batch_file, row_index, event_time AS event_time_text, symbol AS symbol_text,
       CASE WHEN t IS NULL THEN 'bad_time' ELSE 'bad_symbol' END AS reason
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
             THEN try_cast(CASE WHEN regexp_matches(event_time, '(Z|[+-]\d{2}:\d{2})$') THEN event_time ELSE event_time || 'Z' END
                           AS TIMESTAMPTZ) END AS t,
        nullif(upper(regexp_replace(symbol, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')), '') AS s
    FROM ticks
)
WHERE t IS NULL OR s IS NULL
