-- needs: valid_ticks bars_5m bar_features
SELECT symbol, bar_start_time, day, CASE side WHEN 1 THEN 'buy' ELSE 'sell' END AS signal, close_price, ma_5, ma_20
FROM (
    SELECT *, lag(side) OVER (PARTITION BY symbol ORDER BY bar_start_time) AS side_before
    FROM (
        SELECT *, CASE WHEN ma_5 - ma_20 > 1e-9 * abs(ma_20) THEN 1 WHEN ma_20 - ma_5 > 1e-9 * abs(ma_20) THEN -1 END AS side
        FROM bar_features
    )
    WHERE side IS NOT NULL
)
WHERE side <> side_before
