-- needs: valid_ticks bars_5m bar_features ml_features
SELECT symbol, target_direction_1_ahead AS direction, CAST(count(*) AS BIGINT) AS n
FROM ml_features GROUP BY symbol, target_direction_1_ahead ORDER BY symbol, direction
