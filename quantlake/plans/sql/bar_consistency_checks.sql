-- needs: snapshots_utc bar_snapshots_latest
SELECT symbol, bar_start_time, rules
FROM (
    SELECT symbol, bar_start_time,
        concat_ws(',',
            CASE WHEN low_price > least(open_price, close_price) THEN 'low_above_open_close' END,
            CASE WHEN high_price < greatest(open_price, close_price) THEN 'high_below_open_close' END,
            CASE WHEN open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0 THEN 'nonpositive_price' END,
            CASE WHEN volume < 0 THEN 'negative_volume' END,
            CASE WHEN num_trades < 1 THEN 'no_trades' END) AS rules
    FROM bar_snapshots_latest
)
WHERE rules <> ''
