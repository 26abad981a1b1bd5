-- needs: valid_ticks bars_5m bar_features
SELECT symbol, bar_start_time, target_return_1_ahead, target_direction_1_ahead FROM bar_features
