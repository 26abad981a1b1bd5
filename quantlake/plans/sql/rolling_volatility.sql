-- needs: valid_ticks bars_5m bar_features
SELECT symbol, bar_start_time, rolling_vol_5, rolling_vol_20 FROM bar_features
