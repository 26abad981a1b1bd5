-- needs: valid_ticks bars_5m bar_features ml_features
SELECT 'ticks' AS table_name, column_name, n_rows, n_missing FROM (
    SELECT count(*) AS n_rows,
        count(*) FILTER (WHERE batch_file IS NULL) AS batch_file,
        count(*) FILTER (WHERE row_index IS NULL) AS row_index,
        count(*) FILTER (WHERE event_time IS NULL) AS event_time,
        count(*) FILTER (WHERE symbol IS NULL) AS symbol,
        count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS price,
        count(*) FILTER (WHERE size IS NULL) AS size,
        count(*) FILTER (WHERE side IS NULL) AS side,
        count(*) FILTER (WHERE venue IS NULL) AS venue,
        count(*) FILTER (WHERE source IS NULL) AS source
    FROM ticks
) UNPIVOT (n_missing FOR column_name IN (batch_file, row_index, event_time, symbol, price, size, side, venue, source))
UNION ALL
SELECT 'bars_5m', column_name, n_rows, n_missing FROM (
    SELECT count(*) AS n_rows,
        count(*) FILTER (WHERE symbol IS NULL) AS symbol,
        count(*) FILTER (WHERE bar_start_time IS NULL) AS bar_start_time,
        count(*) FILTER (WHERE day IS NULL) AS day,
        count(*) FILTER (WHERE open_price IS NULL OR isnan(open_price)) AS open_price,
        count(*) FILTER (WHERE high_price IS NULL OR isnan(high_price)) AS high_price,
        count(*) FILTER (WHERE low_price IS NULL OR isnan(low_price)) AS low_price,
        count(*) FILTER (WHERE close_price IS NULL OR isnan(close_price)) AS close_price,
        count(*) FILTER (WHERE volume IS NULL OR isnan(volume)) AS volume,
        count(*) FILTER (WHERE num_trades IS NULL) AS num_trades
    FROM bars_5m
) UNPIVOT (n_missing FOR column_name IN (symbol, bar_start_time, day, open_price, high_price, low_price, close_price, volume, num_trades))
UNION ALL
SELECT 'ml_features_5m', column_name, n_rows, n_missing FROM (
    SELECT count(*) AS n_rows,
        count(*) FILTER (WHERE symbol IS NULL) AS symbol,
        count(*) FILTER (WHERE bar_start_time IS NULL) AS bar_start_time,
        count(*) FILTER (WHERE day IS NULL) AS day,
        count(*) FILTER (WHERE close_price IS NULL OR isnan(close_price)) AS close_price,
        count(*) FILTER (WHERE volume IS NULL OR isnan(volume)) AS volume,
        count(*) FILTER (WHERE num_trades IS NULL) AS num_trades,
        count(*) FILTER (WHERE return_1 IS NULL OR isnan(return_1)) AS return_1,
        count(*) FILTER (WHERE rolling_vol_5 IS NULL OR isnan(rolling_vol_5)) AS rolling_vol_5,
        count(*) FILTER (WHERE rolling_vol_20 IS NULL OR isnan(rolling_vol_20)) AS rolling_vol_20,
        count(*) FILTER (WHERE rolling_volume_5 IS NULL OR isnan(rolling_volume_5)) AS rolling_volume_5,
        count(*) FILTER (WHERE ma_5 IS NULL OR isnan(ma_5)) AS ma_5,
        count(*) FILTER (WHERE ma_20 IS NULL OR isnan(ma_20)) AS ma_20,
        count(*) FILTER (WHERE target_return_1_ahead IS NULL OR isnan(target_return_1_ahead)) AS target_return_1_ahead,
        count(*) FILTER (WHERE target_direction_1_ahead IS NULL) AS target_direction_1_ahead
    FROM ml_features
) UNPIVOT (n_missing FOR column_name IN (symbol, bar_start_time, day, close_price, volume, num_trades, return_1, rolling_vol_5,
    rolling_vol_20, rolling_volume_5, ma_5, ma_20, target_return_1_ahead, target_direction_1_ahead))
