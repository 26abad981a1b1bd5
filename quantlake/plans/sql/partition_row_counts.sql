-- needs: valid_ticks current_config tracked_symbols ingest_trade_batches bars_5m bar_features ml_features
SELECT 'trades' AS table_name, day, symbol, CAST(count(*) AS BIGINT) AS n_rows FROM ingest_trade_batches GROUP BY day, symbol
UNION ALL SELECT 'bars_5m', day, symbol, CAST(count(*) AS BIGINT) FROM bars_5m GROUP BY day, symbol
UNION ALL SELECT 'ml_features_5m', day, symbol, CAST(count(*) AS BIGINT) FROM ml_features GROUP BY day, symbol
