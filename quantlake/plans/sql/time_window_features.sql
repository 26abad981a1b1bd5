-- needs: valid_ticks bars_5m
SELECT symbol, bar_start_time,
       close_price / nullif(last_value(close_price) OVER (
           PARTITION BY symbol ORDER BY bar_start_time
           RANGE BETWEEN INTERVAL '60 minutes' PRECEDING AND INTERVAL '30 minutes' PRECEDING), 0) - 1 AS past_return,
       avg(close_price) OVER recent AS mean_close,
       sum(volume) OVER recent AS volume,
       CAST(count(*) OVER recent AS BIGINT) AS n_bars,
       stddev_samp(return_1) OVER recent AS volatility
FROM (
    SELECT *, close_price / nullif(lag(close_price) OVER (PARTITION BY symbol ORDER BY bar_start_time), 0) - 1 AS return_1
    FROM bars_5m
)
WINDOW recent AS (PARTITION BY symbol ORDER BY bar_start_time RANGE BETWEEN INTERVAL '29 minutes' PRECEDING AND CURRENT ROW)
