-- requires: checked_rows
-- First valid one-minute copy of each (timestamp, symbol, exchange) by ingest_id.
SELECT ms AS "timestamp", open, high, low, close, volume, symbol, '1m' AS "interval", exchange, ingest_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY ms, symbol, exchange ORDER BY ingest_id) AS rn
  FROM checked_rows
  WHERE is_valid AND "interval" = '1m'
) t
WHERE rn = 1
