-- needs: snapshots_utc bar_snapshots_latest
SELECT symbol, bar_start_time, day, open_price, high_price, low_price, close_price, volume, num_trades
FROM bar_snapshots_latest
