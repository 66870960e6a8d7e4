-- requires: checked_rows, clean_candles
SELECT * FROM clean_candles
