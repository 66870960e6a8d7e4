-- requires: checked_rows, clean_candles, landed_pages, page_elements, decoded_candles, checked_decoded
-- Valid page candles whose key is not among the clean candles, first arrival per key.
SELECT "timestamp", open, high, low, close, volume, symbol, "interval", exchange, page_id, pos, fetched_at
FROM (
  SELECT d.*, row_number() OVER (PARTITION BY d."timestamp", d.symbol, d."interval", d.exchange
                                 ORDER BY d.fetched_at, d.page_id, d.pos) AS rn
  FROM checked_decoded d
  WHERE d.is_valid AND NOT EXISTS (
    SELECT 1 FROM clean_candles c WHERE c."timestamp" = d."timestamp" AND c.symbol = d.symbol
      AND c."interval" = d."interval" AND c.exchange = d.exchange)
) t WHERE rn = 1
