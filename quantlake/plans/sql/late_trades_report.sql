-- needs: valid_ticks
-- Arrival is the UTC run stamp in the batch file name; threshold 2 hours.
SELECT CAST(event_time AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE late_us > 7200000000) AS BIGINT) AS n_late,
       CAST(floor(max(late_us) / 1000000) AS BIGINT) AS max_lateness_seconds
FROM (
    SELECT event_time,
           epoch_us(strptime(regexp_extract(batch_file, '(\d{8}T\d{6}Z)', 1), '%Y%m%dT%H%M%SZ')) - epoch_us(event_time) AS late_us
    FROM valid_ticks
)
GROUP BY 1
