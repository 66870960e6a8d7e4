-- requires: landed_pages, page_elements
SELECT page_id, CAST(pos AS INT) AS pos,
       CASE WHEN exchange = 'binance' THEN TRY_CAST(e ->> '$[0]' AS BIGINT)
            ELSE TRY_CAST(e ->> '$[0]' AS BIGINT) * 1000 END AS "timestamp",
       TRY_CAST(e ->> '$[1]' AS DOUBLE) AS open,
       TRY_CAST(CASE WHEN exchange = 'binance' THEN e ->> '$[2]' ELSE e ->> '$[3]' END AS DOUBLE) AS high,
       TRY_CAST(CASE WHEN exchange = 'binance' THEN e ->> '$[3]' ELSE e ->> '$[4]' END AS DOUBLE) AS low,
       TRY_CAST(CASE WHEN exchange = 'binance' THEN e ->> '$[4]' ELSE e ->> '$[2]' END AS DOUBLE) AS close,
       TRY_CAST(e ->> '$[5]' AS DOUBLE) AS volume,
       symbol, '1m' AS "interval", exchange, fetched_at
FROM page_elements
