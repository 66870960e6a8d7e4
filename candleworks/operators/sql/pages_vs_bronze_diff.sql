-- requires: checked_rows, clean_candles, landed_pages, page_elements, decoded_candles, checked_decoded
SELECT b."timestamp", b.symbol, b.exchange, b.close AS bronze_close, p.close AS page_close,
       b.volume AS bronze_volume, p.volume AS page_volume,
       list_filter([CASE WHEN b.open IS DISTINCT FROM p.open THEN 'open' END,
                    CASE WHEN b.high IS DISTINCT FROM p.high THEN 'high' END,
                    CASE WHEN b.low IS DISTINCT FROM p.low THEN 'low' END,
                    CASE WHEN b.close IS DISTINCT FROM p.close THEN 'close' END,
                    CASE WHEN b.volume IS DISTINCT FROM p.volume THEN 'volume' END], lambda x: x IS NOT NULL) AS fields
FROM clean_candles b
JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "timestamp", symbol, exchange
                                                  ORDER BY fetched_at, page_id, pos) AS rn
                     FROM checked_decoded WHERE is_valid) x WHERE rn = 1) p
  ON b."timestamp" = p."timestamp" AND b.symbol = p.symbol AND b.exchange = p.exchange
WHERE b.open IS DISTINCT FROM p.open OR b.high IS DISTINCT FROM p.high OR b.low IS DISTINCT FROM p.low
   OR b.close IS DISTINCT FROM p.close OR b.volume IS DISTINCT FROM p.volume
