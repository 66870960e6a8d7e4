-- requires: checked_rows, clean_candles, dim_time
SELECT c."timestamp", c.open, c.high, c.low, c.close, c.volume, c.symbol, c."interval", c.exchange,
       d.utc_timestamp, d.session, d.is_london_killzone, d.is_ny_killzone, d.is_london_ny_overlap,
       d.date, d.weekday, d.hour
FROM clean_candles c JOIN dim_time d ON c."timestamp" = d.epoch
