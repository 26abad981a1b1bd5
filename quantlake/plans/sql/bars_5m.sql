-- needs: valid_ticks
-- 5-minute OHLCV bars; open/close ordered by time, then batch file, then row.
SELECT
    symbol,
    bar_start_time,
    CAST(bar_start_time AS DATE) AS day,
    arg_min(price, {'t': event_time, 'f': batch_file, 'r': row_index}) FILTER (WHERE price IS NOT NULL) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    arg_max(price, {'t': event_time, 'f': batch_file, 'r': row_index}) FILTER (WHERE price IS NOT NULL) AS close_price,
    coalesce(CAST(sum(size) AS DOUBLE), 0.0) AS volume,
    CAST(count(price) AS BIGINT) AS num_trades
FROM (SELECT *, time_bucket(INTERVAL '5 minutes', event_time) AS bar_start_time FROM valid_ticks)
GROUP BY symbol, bar_start_time
HAVING count(price) > 0
