-- needs: valid_ticks bars_5m
-- Every bar with returns, rolling frames (rows, not time) and next-bar targets.
SELECT
    *,
    CASE WHEN count(return_1) OVER (PARTITION BY symbol ORDER BY bar_start_time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) >= 3
         THEN stddev_samp(return_1) OVER (PARTITION BY symbol ORDER BY bar_start_time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS rolling_vol_5,
    CASE WHEN count(return_1) OVER (PARTITION BY symbol ORDER BY bar_start_time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) >= 5
         THEN stddev_samp(return_1) OVER (PARTITION BY symbol ORDER BY bar_start_time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS rolling_vol_20,
    sum(volume) OVER (PARTITION BY symbol ORDER BY bar_start_time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS rolling_volume_5,
    CASE WHEN count(close_price) OVER (PARTITION BY symbol ORDER BY bar_start_time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) >= 3
         THEN avg(close_price) OVER (PARTITION BY symbol ORDER BY bar_start_time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS ma_5,
    CASE WHEN count(close_price) OVER (PARTITION BY symbol ORDER BY bar_start_time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) >= 5
         THEN avg(close_price) OVER (PARTITION BY symbol ORDER BY bar_start_time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS ma_20,
    CAST(CASE WHEN target_return_1_ahead > 0 THEN 1 ELSE 0 END AS BIGINT) AS target_direction_1_ahead
FROM (
    SELECT
        *,
        close_price / nullif(lag(close_price) OVER (PARTITION BY symbol ORDER BY bar_start_time), 0) - 1 AS return_1,
        lead(close_price) OVER (PARTITION BY symbol ORDER BY bar_start_time) / nullif(close_price, 0) - 1 AS target_return_1_ahead
    FROM bars_5m
)
