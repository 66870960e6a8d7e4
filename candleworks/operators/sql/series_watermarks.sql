-- requires: checked_rows, clean_candles
SELECT s.series_id, s.symbol, '1m' AS "interval", s.exchange,
       (SELECT max(c."timestamp") FROM clean_candles c WHERE c.symbol = s.symbol AND c.exchange = s.exchange) AS last_ts
FROM tracked_series s
