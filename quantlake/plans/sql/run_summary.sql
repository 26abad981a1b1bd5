-- needs: valid_ticks bars_5m bar_features ml_features
SELECT 'trades' AS stage, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT nullif(upper(regexp_replace(symbol, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')), '')) AS BIGINT) AS n_symbols
FROM ticks
UNION ALL SELECT 'bars', CAST(count(*) AS BIGINT), CAST(count(DISTINCT symbol) AS BIGINT) FROM bars_5m
UNION ALL SELECT 'features', CAST(count(*) AS BIGINT), CAST(count(DISTINCT symbol) AS BIGINT) FROM ml_features
