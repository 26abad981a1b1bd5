-- needs: valid_ticks bars_5m
SELECT day, rank, symbol, volume
FROM (
    SELECT day, symbol, volume,
           CAST(row_number() OVER (PARTITION BY day ORDER BY volume DESC, symbol) AS INTEGER) AS rank
    FROM (SELECT symbol, day, sum(volume) AS volume FROM bars_5m GROUP BY symbol, day)
)
WHERE rank <= 5
