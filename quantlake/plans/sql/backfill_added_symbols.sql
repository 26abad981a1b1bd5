-- needs: valid_ticks current_config tracked_symbols parse_ticker_text apply_watchlist_edits
SELECT batch_file, row_index, event_time, CAST(event_time AS DATE) AS day, symbol, price, size, side, venue, source
FROM valid_ticks
WHERE symbol IN (SELECT symbol FROM tracked_symbols UNION SELECT symbol FROM apply_watchlist_edits)
