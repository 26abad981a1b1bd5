-- needs: valid_ticks current_config tracked_symbols ingest_trade_batches
SELECT 'trades_batch_20240308T080500Z.parquet' AS batch_file,
       row_number() OVER (ORDER BY batch_file, row_index) - 1 AS row_index,
       event_time, day, symbol, price, size, side, venue, source
FROM ingest_trade_batches
