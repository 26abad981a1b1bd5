-- needs: valid_ticks bars_5m
SELECT symbol, bar_start_time, day, open_price, high_price, low_price, close_price, volume, num_trades, bar_rank
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY bar_start_time DESC) AS INTEGER) AS bar_rank FROM bars_5m)
WHERE bar_rank <= 3
