-- needs: valid_ticks
SELECT *, CASE WHEN buy_volume + sell_volume <> 0 THEN (buy_volume - sell_volume) / (buy_volume + sell_volume) END AS imbalance
FROM (
    SELECT symbol, time_bucket(INTERVAL '5 minutes', event_time) AS bar_start_time,
           coalesce(CAST(sum(size) FILTER (WHERE upper(trim(side)) = 'BUY') AS DOUBLE), 0.0) AS buy_volume,
           coalesce(CAST(sum(size) FILTER (WHERE upper(trim(side)) = 'SELL') AS DOUBLE), 0.0) AS sell_volume
    FROM valid_ticks
    GROUP BY ALL
    HAVING count(price) > 0
)
