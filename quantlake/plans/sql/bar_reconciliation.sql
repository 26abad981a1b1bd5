-- needs: valid_ticks bars_5m snapshots_utc bar_snapshots_latest
SELECT coalesce(l.symbol, r.symbol) AS symbol,
       coalesce(l.bar_start_time, r.bar_start_time) AS bar_start_time,
       CASE WHEN r.symbol IS NULL THEN 'only_ticks'
            WHEN l.symbol IS NULL THEN 'only_snapshots'
            WHEN l.open_price = r.open_price AND l.high_price = r.high_price AND l.low_price = r.low_price
             AND l.close_price = r.close_price AND l.volume = r.volume AND l.num_trades = r.num_trades THEN 'same'
            ELSE 'differs' END AS status,
       l.close_price - r.close_price AS close_diff
FROM bars_5m l
FULL OUTER JOIN bar_snapshots_latest r ON l.symbol = r.symbol AND l.bar_start_time = r.bar_start_time
