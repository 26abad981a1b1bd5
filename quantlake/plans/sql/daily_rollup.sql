-- needs: valid_ticks bars_5m
SELECT symbol, day, avg(close_price) AS avg_close, max(high_price) AS daily_high,
       min(low_price) AS daily_low, sum(volume) AS total_volume
FROM bars_5m
WHERE day BETWEEN DATE '2024-02-01' AND DATE '2024-03-05'
GROUP BY symbol, day
ORDER BY day, symbol
