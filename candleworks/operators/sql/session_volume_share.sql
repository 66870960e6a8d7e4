-- requires: checked_rows, clean_candles, dim_time, enriched_candles
SELECT *, CASE WHEN sum(volume) OVER (PARTITION BY symbol, exchange, date) = 0 THEN NULL
               ELSE volume / sum(volume) OVER (PARTITION BY symbol, exchange, date) END AS share
FROM (SELECT symbol, exchange, date, session, count(*) AS candles, sum(volume) AS volume
      FROM enriched_candles GROUP BY ALL) t
