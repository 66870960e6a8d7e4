-- requires: checked_rows, clean_candles
SELECT series_id, symbol, exchange, last_ts,
       CAST(floor((as_of - last_ts) / 60000) AS BIGINT) AS lag_minutes
FROM (SELECT s.series_id, s.symbol, s.exchange,
             (SELECT max(c."timestamp") FROM clean_candles c WHERE c.symbol = s.symbol AND c.exchange = s.exchange) AS last_ts,
             (SELECT max(fetched_at) FROM raw_ohlc) AS as_of
      FROM tracked_series s WHERE is_active) t
WHERE last_ts IS NULL OR as_of - last_ts > 3600000
