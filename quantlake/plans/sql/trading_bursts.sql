-- needs: valid_ticks
-- Trades less than 30 seconds after the one before belong together; 10 or more make a burst.
SELECT symbol, min(event_time) AS start_time, max(event_time) AS end_time, CAST(count(*) AS BIGINT) AS n_trades,
       coalesce(CAST(sum(size) AS DOUBLE), 0.0) AS volume, min(price) AS low_price, max(price) AS high_price
FROM (
    SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY symbol ORDER BY event_time, batch_file, row_index ROWS UNBOUNDED PRECEDING) AS burst
    FROM (
        SELECT *, coalesce(event_time - lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time, batch_file, row_index)
                           >= INTERVAL '30 seconds', true) AS opens
        FROM valid_ticks
    )
)
GROUP BY symbol, burst
HAVING count(*) >= 10
