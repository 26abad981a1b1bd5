-- needs: valid_ticks current_config tracked_symbols ingest_trade_batches
SELECT CAST(count(*) AS BIGINT) AS n_trades FROM ingest_trade_batches
