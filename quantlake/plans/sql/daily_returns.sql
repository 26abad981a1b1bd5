-- needs: valid_ticks suspect_prices clean_bars
-- Last close of each weekday over the last close of the weekday before it.
SELECT today.symbol, today.day, today.close / before.close - 1 AS return_1
FROM (SELECT symbol, day, arg_max(close_price, bar_start_time) AS close FROM clean_bars GROUP BY symbol, day) AS today
JOIN (SELECT symbol, day, arg_max(close_price, bar_start_time) AS close FROM clean_bars GROUP BY symbol, day) AS before
  ON today.symbol = before.symbol AND before.day = today.day - CASE isodow(today.day) WHEN 1 THEN 3 ELSE 1 END
WHERE isodow(today.day) <= 5
