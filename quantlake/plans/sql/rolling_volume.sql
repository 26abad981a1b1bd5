-- needs: valid_ticks bars_5m bar_features
SELECT symbol, bar_start_time, rolling_volume_5 FROM bar_features
