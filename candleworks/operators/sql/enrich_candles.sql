-- requires: checked_rows, clean_candles, dim_time, enriched_candles
SELECT * EXCLUDE (date, weekday, hour) FROM enriched_candles
