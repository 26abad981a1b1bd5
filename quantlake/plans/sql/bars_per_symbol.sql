-- needs: valid_ticks bars_5m
SELECT symbol, CAST(count(*) AS BIGINT) AS n_bars FROM bars_5m GROUP BY symbol ORDER BY n_bars DESC, symbol
