-- needs: valid_ticks bars_5m bar_features ml_features
SELECT symbol, day, avg(rolling_vol_5) AS avg_rolling_vol_5, max(rolling_vol_5) AS max_rolling_vol_5
FROM ml_features GROUP BY symbol, day
