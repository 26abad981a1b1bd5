-- needs: valid_ticks bars_5m bar_features
SELECT symbol, bar_start_time, ma_5, ma_20 FROM bar_features
