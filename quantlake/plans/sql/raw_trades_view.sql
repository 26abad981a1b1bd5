-- needs: valid_ticks current_config tracked_symbols ingest_trade_batches
SELECT symbol, event_time AS trade_time, price, CAST(size AS DOUBLE) AS size FROM ingest_trade_batches
