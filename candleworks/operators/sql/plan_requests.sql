-- requires: checked_rows, clean_candles
SELECT series_id, exchange,
       CASE WHEN exchange = 'kucoin' THEN base_asset || '-' || quote_asset ELSE symbol END AS request_symbol,
       CASE WHEN exchange = 'binance' THEN '1m' WHEN exchange = 'kucoin' THEN '1min' END AS interval_param,
       CAST(CASE WHEN exchange = 'binance' THEN 1000 END AS INT) AS page_limit,
       CASE WHEN exchange = 'binance' THEN last_ts + 1 WHEN exchange = 'kucoin' THEN CAST(floor(last_ts / 1000) AS BIGINT) END AS start_param
FROM (SELECT s.*, (SELECT max(c."timestamp") FROM clean_candles c
                   WHERE c.symbol = s.symbol AND c.exchange = s.exchange) AS last_ts
      FROM tracked_series s WHERE is_active) t
