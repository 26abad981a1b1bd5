-- needs: valid_ticks bars_5m bar_features
SELECT symbol, bar_start_time, day, close_price, volume, num_trades, return_1, rolling_vol_5, rolling_vol_20,
       rolling_volume_5, ma_5, ma_20, target_return_1_ahead, target_direction_1_ahead
FROM bar_features
WHERE return_1 IS NOT NULL AND rolling_vol_5 IS NOT NULL AND rolling_volume_5 IS NOT NULL
  AND ma_5 IS NOT NULL AND target_return_1_ahead IS NOT NULL
