-- requires: checked_rows
-- First valid copy of each minute of a series, with names that differ from a registered pair
-- only in outer spaces and letter case taken back to it.
SELECT ms AS "timestamp", open, high, low, close, volume, s AS symbol, '1m' AS "interval", e AS exchange, ingest_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY ms, s, e ORDER BY ingest_id) AS rn
  FROM (
    SELECT c.ms, c.open, c.high, c.low, c.close, c.volume, c.ingest_id,
           coalesce(own.symbol, fit.pair.symbol, c.symbol) AS s, coalesce(own.exchange, fit.pair.exchange, c.exchange) AS e
    FROM checked_rows c
    LEFT JOIN (SELECT DISTINCT symbol, exchange FROM tracked_series) own ON own.symbol = c.symbol AND own.exchange = c.exchange
    LEFT JOIN (SELECT lower(trim(symbol, ' ')) AS ls, lower(trim(exchange, ' ')) AS le, min({'symbol': symbol, 'exchange': exchange}) AS pair
               FROM tracked_series GROUP BY 1, 2) fit
      ON fit.ls = lower(trim(c.symbol, ' ')) AND fit.le = lower(trim(c.exchange, ' '))
    WHERE c.is_valid AND c."interval" = '1m') named
) t
WHERE rn = 1
