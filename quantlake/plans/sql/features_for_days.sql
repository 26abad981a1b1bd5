-- needs: valid_ticks bars_5m bar_features ml_features
SELECT * FROM ml_features WHERE day BETWEEN DATE '2024-02-12' AND DATE '2024-02-16'
