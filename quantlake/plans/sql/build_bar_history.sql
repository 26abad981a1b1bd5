-- needs: snapshots_utc
SELECT symbol, bar_start_time, day, valid_from,
       lead(valid_from) OVER (PARTITION BY symbol, bar_start_time ORDER BY valid_from) AS valid_to,
       open_price, high_price, low_price, close_price, volume, num_trades
FROM (
    SELECT *, strptime(regexp_extract(snapshot_file, '(\d{8}T\d{6}Z)', 1), '%Y%m%dT%H%M%SZ') AS valid_from,
           lag((open_price, high_price, low_price, close_price, volume, num_trades))
               OVER (PARTITION BY symbol, bar_start_time ORDER BY snapshot_file) AS before
    FROM snapshots_utc
)
WHERE before IS DISTINCT FROM (open_price, high_price, low_price, close_price, volume, num_trades)
