-- needs: valid_ticks suspect_prices clean_bars daily_returns
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, CAST(count(*) AS BIGINT) AS n_days,
       CASE WHEN min(a.return_1) < max(a.return_1) AND min(b.return_1) < max(b.return_1)
            THEN corr(a.return_1, b.return_1) END AS correlation
FROM daily_returns AS a JOIN daily_returns AS b ON a.day = b.day AND a.symbol < b.symbol
GROUP BY ALL
HAVING count(*) >= 10
