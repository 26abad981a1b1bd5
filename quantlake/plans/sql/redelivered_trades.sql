SELECT event_time, symbol, price, size, side, venue, source,
       CAST(count(DISTINCT batch_file) AS BIGINT) AS n_files, CAST(count(*) AS BIGINT) AS n_rows
FROM ticks
GROUP BY event_time, symbol, price, size, side, venue, source
HAVING count(DISTINCT batch_file) >= 2
