-- requires: checked_rows, clean_candles
SELECT symbol, date, count(*) FILTER (WHERE b AND k) AS both,
       count(*) FILTER (WHERE b AND NOT k) AS binance_only, count(*) FILTER (WHERE k AND NOT b) AS kucoin_only,
       count(*) FILTER (WHERE b AND k) / count(*) AS overlap
FROM (SELECT symbol, "timestamp", CAST(epoch_ms("timestamp") AS DATE) AS date,
             bool_or(exchange = 'binance') AS b, bool_or(exchange = 'kucoin') AS k
      FROM clean_candles WHERE exchange IN ('binance', 'kucoin') GROUP BY ALL) m
GROUP BY symbol, date
