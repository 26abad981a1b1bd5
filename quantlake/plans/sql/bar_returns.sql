-- needs: valid_ticks bars_5m bar_features
SELECT symbol, bar_start_time, return_1 FROM bar_features
