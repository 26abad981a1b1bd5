-- needs: snapshots_utc
SELECT symbol, bar_start_time, day, open_price, high_price, low_price, close_price, volume, num_trades, snapshot_file
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, bar_start_time ORDER BY snapshot_file DESC) AS rn
    FROM snapshots_utc
)
WHERE rn = 1
