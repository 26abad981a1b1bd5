-- needs: valid_ticks current_config tracked_symbols ingest_trade_batches bars_5m bar_features ml_features
SELECT 'trades' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM ingest_trade_batches
UNION ALL SELECT 'bars_5m', CAST(count(*) AS BIGINT) FROM bars_5m
UNION ALL SELECT 'ml_features_5m', CAST(count(*) AS BIGINT) FROM ml_features
