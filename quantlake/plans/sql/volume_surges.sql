-- needs: valid_ticks bars_5m
-- More than 3 times the usual volume of at least 5 earlier days; high bars up to 15 minutes apart join.
SELECT symbol, min(bar_start_time) AS start_time, max(bar_start_time) + INTERVAL '5 minutes' AS end_time,
       CAST(count(*) AS BIGINT) AS n_bars, sum(volume) AS volume, sum(usual) AS usual_volume,
       CASE WHEN arg_min(open_price, bar_start_time) <> 0
            THEN arg_max(close_price, bar_start_time) / arg_min(open_price, bar_start_time) - 1 END AS price_change
FROM (
    SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY symbol ORDER BY bar_start_time) AS surge
    FROM (
        SELECT *, coalesce(bar_start_time - lag(bar_start_time) OVER (PARTITION BY symbol ORDER BY bar_start_time)
                           > INTERVAL '15 minutes', true) AS opens
        FROM (
            SELECT bar.*, past.usual
            FROM bars_5m AS bar, LATERAL (
                SELECT count(*) AS n, sum(volume) AS total, avg(volume) AS usual FROM bars_5m AS earlier
                WHERE earlier.symbol = bar.symbol AND earlier.day < bar.day
                  AND CAST(earlier.bar_start_time AS TIME) = CAST(bar.bar_start_time AS TIME)
            ) AS past
            WHERE past.n >= 5 AND past.n * bar.volume > 3 * past.total
        )
    )
)
GROUP BY symbol, surge
