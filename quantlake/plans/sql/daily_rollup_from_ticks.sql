-- needs: valid_ticks bars_5m
SELECT symbol, day, avg(close_price) AS avg_close, max(high_price) AS daily_high,
       min(low_price) AS daily_low, sum(volume) AS total_volume
FROM bars_5m
GROUP BY symbol, day
