-- needs: current_config parse_ticker_text apply_watchlist_edits trades_normalized
SELECT * FROM trades_normalized WHERE symbol IN (SELECT symbol FROM apply_watchlist_edits)
