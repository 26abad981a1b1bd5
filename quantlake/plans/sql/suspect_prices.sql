-- needs: valid_ticks
-- The typical price is the exact lower median of the positive prices per symbol and UTC day.
SELECT batch_file, row_index, event_time, trades.symbol, price, typical_price,
       CASE WHEN price <= 0 THEN 'nonpositive' WHEN price > 10 * typical_price THEN 'too_high' ELSE 'too_low' END AS reason
FROM valid_ticks AS trades
LEFT JOIN (
    SELECT symbol, day, max(price) FILTER (WHERE place = (n + 1) // 2) AS typical_price
    FROM (
        SELECT symbol, CAST(event_time AS DATE) AS day, price,
               row_number() OVER (PARTITION BY symbol, CAST(event_time AS DATE) ORDER BY price) AS place,
               count(*) OVER (PARTITION BY symbol, CAST(event_time AS DATE)) AS n
        FROM valid_ticks WHERE price > 0
    )
    GROUP BY symbol, day
) AS typical ON typical.symbol = trades.symbol AND day = CAST(event_time AS DATE)
WHERE price <= 0 OR price > 10 * typical_price OR (price > 0 AND price * 10 < typical_price)
