-- needs: valid_ticks bars_5m bar_features ml_features
SELECT l.symbol, l.last_bar_time, l.last_close, l.last_day, v.volume AS last_day_volume, f.avg_vol_5 AS last_day_avg_vol_5
FROM (
    SELECT symbol, max(bar_start_time) AS last_bar_time, arg_max(close_price, bar_start_time) AS last_close,
           arg_max(day, bar_start_time) AS last_day
    FROM bars_5m GROUP BY symbol
) l
LEFT JOIN (SELECT symbol, day, sum(volume) AS volume FROM bars_5m GROUP BY symbol, day) v
       ON v.symbol = l.symbol AND v.day = l.last_day
LEFT JOIN (SELECT symbol, day, avg(rolling_vol_5) AS avg_vol_5 FROM ml_features GROUP BY symbol, day) f
       ON f.symbol = l.symbol AND f.day = l.last_day
