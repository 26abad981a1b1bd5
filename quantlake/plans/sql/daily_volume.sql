-- needs: valid_ticks bars_5m
SELECT symbol, day, sum(volume) AS volume FROM bars_5m GROUP BY symbol, day
