-- needs: valid_ticks snapshots_utc
-- The newest copy of each trade's bar among the files written up to the trade's arrival.
SELECT batch_file, row_index, event_time, trade.symbol, trade.bar_start_time, price,
       stored.snapshot_file AS stored_file, stored.close_price AS stored_close,
       price > stored.high_price OR price < stored.low_price AS outside_range
FROM (
    SELECT *, time_bucket(INTERVAL '5 minutes', event_time) AS bar_start_time,
           regexp_extract(batch_file, '(\d{8}T\d{6}Z)', 1) AS arrival
    FROM valid_ticks
) AS trade
ASOF JOIN (
    SELECT DISTINCT *, regexp_extract(snapshot_file, '(\d{8}T\d{6}Z)', 1) AS written FROM snapshots_utc
) AS stored
ON trade.symbol = stored.symbol AND trade.bar_start_time = stored.bar_start_time AND trade.arrival >= stored.written
