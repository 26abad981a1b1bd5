-- needs: valid_ticks bars_5m
-- 16-column feature table: frames must be full; rows need a defined next-bar return.
SELECT symbol, bar_start_time, day, open_price, high_price, low_price, close_price, volume, num_trades,
       return_1, return_3, return_6,
       CASE WHEN count(return_1) OVER (PARTITION BY symbol ORDER BY bar_start_time ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6
            THEN stddev_samp(return_1) OVER (PARTITION BY symbol ORDER BY bar_start_time ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS vol_6,
       sma_6, sma_12,
       CAST(CASE WHEN next_return > 0 THEN 1 ELSE 0 END AS BIGINT) AS target_up
FROM (
    SELECT *,
        close_price / nullif(lag(close_price, 1) OVER w, 0) - 1 AS return_1,
        close_price / nullif(lag(close_price, 3) OVER w, 0) - 1 AS return_3,
        close_price / nullif(lag(close_price, 6) OVER w, 0) - 1 AS return_6,
        lead(close_price) OVER w / nullif(close_price, 0) - 1 AS next_return,
        CASE WHEN count(*) OVER (PARTITION BY symbol ORDER BY bar_start_time ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6
             THEN avg(close_price) OVER (PARTITION BY symbol ORDER BY bar_start_time ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS sma_6,
        CASE WHEN count(*) OVER (PARTITION BY symbol ORDER BY bar_start_time ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12
             THEN avg(close_price) OVER (PARTITION BY symbol ORDER BY bar_start_time ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) END AS sma_12
    FROM bars_5m
    WINDOW w AS (PARTITION BY symbol ORDER BY bar_start_time)
)
QUALIFY next_return IS NOT NULL
