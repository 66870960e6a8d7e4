-- requires: landed_pages
-- Candle arrays of pages with the exchange's shape, with their 0-based position.
SELECT page_id, exchange, symbol, fetched_at, e, pos
FROM (
  SELECT page_id, exchange, symbol, fetched_at, elems,
         unnest(elems) AS e, unnest(range(len(elems))) AS pos
  FROM (
    SELECT page_id, exchange, symbol, fetched_at,
           CASE WHEN exchange = 'binance' AND json_type(j) = 'ARRAY' THEN CAST(j AS JSON[])
                WHEN exchange = 'kucoin' AND json_type(j) = 'OBJECT' AND json_type(j -> '$.code') = 'VARCHAR'
                     AND j ->> '$.code' = '200000' AND json_type(j -> '$.data') = 'ARRAY'
                THEN CAST(j -> '$.data' AS JSON[]) END AS elems
    FROM landed_pages
  ) s
  WHERE elems IS NOT NULL AND len(list_filter(elems, lambda x: json_type(x) <> 'ARRAY')) = 0
) t
