-- needs: valid_ticks bars_5m bar_features build_trade_signals suspect_prices clean_bars
SELECT symbol, count(*) AS n_trades, count(*) FILTER (WHERE exit_price > entry_price) AS n_wins,
       product(exit_price / entry_price) - 1 AS total_return, min(exit_price / entry_price - 1) AS worst_return
FROM (
    SELECT symbol, signal, open_price AS entry_price,
           coalesce(lead(open_price) OVER (PARTITION BY symbol ORDER BY signal_time), last_close) AS exit_price
    FROM (
        SELECT s.symbol, s.signal, s.bar_start_time AS signal_time, b.open_price
        FROM build_trade_signals AS s
        ASOF JOIN clean_bars AS b ON s.symbol = b.symbol AND s.bar_start_time < b.bar_start_time
    )
    JOIN (SELECT symbol, arg_max(close_price, bar_start_time) AS last_close FROM clean_bars GROUP BY symbol) USING (symbol)
)
WHERE signal = 'buy'
GROUP BY symbol
