-- needs: valid_ticks bars_5m
-- The most traded symbol (by valid ticks) over [2024-02-05, 2024-03-04).
SELECT bar_start_time, open_price, high_price, low_price, close_price, volume, num_trades
FROM bars_5m
WHERE symbol = (SELECT symbol FROM valid_ticks GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1)
  AND bar_start_time >= TIMESTAMP '2024-02-05 00:00:00' AND bar_start_time < TIMESTAMP '2024-03-04 00:00:00'
ORDER BY bar_start_time
