-- needs: snapshots_utc
SELECT symbol, bar_start_time,
       CAST(count(*) AS BIGINT) AS n_snapshots,
       CAST(count(DISTINCT (open_price, high_price, low_price, close_price, volume, num_trades)) AS BIGINT) AS n_versions,
       arg_min(close_price, snapshot_file) AS first_close,
       arg_max(close_price, snapshot_file) AS last_close,
       arg_max(volume, snapshot_file) - arg_min(volume, snapshot_file) AS volume_change
FROM snapshots_utc
GROUP BY symbol, bar_start_time
HAVING count(DISTINCT (open_price, high_price, low_price, close_price, volume, num_trades)) >= 2
