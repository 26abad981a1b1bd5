-- needs: valid_ticks current_config tracked_symbols ingest_trade_batches bars_5m bar_features ml_features
SELECT 'market_raw' AS database, 'trades' AS table_name, CAST(10 AS BIGINT) AS n_columns, CAST(count(*) AS BIGINT) AS n_rows FROM ingest_trade_batches
UNION ALL SELECT 'market_curated', 'bars_5m', CAST(9 AS BIGINT), CAST(count(*) AS BIGINT) FROM bars_5m
UNION ALL SELECT 'market_curated', 'ml_features_5m', CAST(14 AS BIGINT), CAST(count(*) AS BIGINT) FROM ml_features
