-- needs: valid_ticks bars_5m
SELECT symbol, max(bar_start_time) AS last_bar_time, arg_max(close_price, bar_start_time) AS last_close
FROM bars_5m GROUP BY symbol
