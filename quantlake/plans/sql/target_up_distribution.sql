-- needs: valid_ticks bars_5m ml_features_wide
SELECT target_up, CAST(count(*) AS BIGINT) AS n_rows FROM ml_features_wide GROUP BY target_up ORDER BY target_up
