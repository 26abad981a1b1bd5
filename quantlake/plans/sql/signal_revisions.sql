-- needs: valid_ticks
-- The signals of every nightly run over the ticks that had arrived by then, each run computed in full.
SELECT * FROM (
WITH arrived AS (
    SELECT *, time_bucket(INTERVAL '5 minutes', event_time) AS bar_start_time,
           strptime(regexp_extract(batch_file, '\d{8}T\d{6}Z'), '%Y%m%dT%H%M%SZ') AS arrival
    FROM valid_ticks
), runs AS (
    SELECT unnest(generate_series(date_trunc('day', min(arrival)), date_trunc('day', max(arrival) - INTERVAL 1 microsecond) + INTERVAL 1 day, INTERVAL 1 day)) AS run
    FROM arrived
), closes AS (
    SELECT run, symbol, bar_start_time, arg_max(price, {'t': event_time, 'f': batch_file, 'r': row_index}) AS close_price
    FROM runs JOIN arrived ON arrival <= run
    WHERE price IS NOT NULL
    GROUP BY ALL
), averages AS (
    SELECT *, CASE WHEN count(*) OVER short >= 3 THEN avg(close_price) OVER short END AS ma_5,
           CASE WHEN count(*) OVER long >= 5 THEN avg(close_price) OVER long END AS ma_20
    FROM closes
    WINDOW short AS (PARTITION BY run, symbol ORDER BY bar_start_time ROWS 4 PRECEDING),
           long AS (PARTITION BY run, symbol ORDER BY bar_start_time ROWS 19 PRECEDING)
), sides AS (
    SELECT *, CASE WHEN ma_5 > ma_20 THEN 'buy' ELSE 'sell' END AS signal
    FROM averages
    WHERE abs(ma_5 - ma_20) > 1e-9 * abs(ma_20)
), signals AS (
    SELECT *, lag(signal) OVER (PARTITION BY run, symbol ORDER BY bar_start_time) AS signal_before FROM sides
)
SELECT symbol, bar_start_time, signal, min(run) AS first_seen, max(run) = (SELECT max(run) FROM runs) AS is_final
FROM signals
WHERE signal <> signal_before
GROUP BY symbol, bar_start_time, signal
)
