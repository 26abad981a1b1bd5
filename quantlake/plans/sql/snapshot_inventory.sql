-- needs: snapshots_utc
SELECT snapshot_file,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT symbol) AS BIGINT) AS n_symbols,
       min(day) AS first_day,
       max(day) AS last_day,
       CAST(count(*) FILTER (WHERE same) AS BIGINT) AS n_same_as_previous
FROM (
    SELECT *,
        coalesce((day, open_price, high_price, low_price, close_price, volume, num_trades)
                 = lag((day, open_price, high_price, low_price, close_price, volume, num_trades))
                   OVER (PARTITION BY symbol, bar_start_time ORDER BY snapshot_file), false) AS same
    FROM snapshots_utc
)
GROUP BY snapshot_file
