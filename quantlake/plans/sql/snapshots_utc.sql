-- Stored snapshot bars with bar_start_time as a UTC wall-clock timestamp.
SELECT snapshot_file, symbol, timezone('UTC', bar_start_time) AS bar_start_time, day,
       open_price, high_price, low_price, close_price, volume, num_trades
FROM bar_snapshots
