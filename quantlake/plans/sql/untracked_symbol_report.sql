-- needs: valid_ticks current_config tracked_symbols
SELECT symbol, CAST(count(*) AS BIGINT) AS n_rows, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM valid_ticks
WHERE symbol NOT IN (SELECT symbol FROM tracked_symbols)
GROUP BY symbol
