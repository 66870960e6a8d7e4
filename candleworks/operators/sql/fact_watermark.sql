-- requires: checked_rows, clean_candles
SELECT coalesce(max("timestamp"), 0) AS max_ts FROM clean_candles
