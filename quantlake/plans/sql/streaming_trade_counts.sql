-- needs: valid_ticks
SELECT symbol, CAST(count(*) AS BIGINT) AS n_trades, CAST(coalesce(sum(size), 0) AS BIGINT) AS total_size
FROM valid_ticks GROUP BY symbol
