-- requires: checked_rows, clean_candles
-- Last known close of each exchange at every minute that either traded.
SELECT m.symbol, m."timestamp", binance_close, (m."timestamp" - binance_ts) // 60000 AS binance_age,
       kucoin_close, (m."timestamp" - kucoin_ts) // 60000 AS kucoin_age,
       CASE WHEN binance_close <> 0 THEN (kucoin_close - binance_close) / binance_close END AS spread_rel
FROM (SELECT DISTINCT symbol, "timestamp" FROM clean_candles WHERE exchange IN ('binance', 'kucoin')) m
ASOF LEFT JOIN (SELECT symbol, "timestamp" AS binance_ts, close AS binance_close FROM clean_candles WHERE exchange = 'binance') b
  ON m.symbol = b.symbol AND m."timestamp" >= b.binance_ts
ASOF LEFT JOIN (SELECT symbol, "timestamp" AS kucoin_ts, close AS kucoin_close FROM clean_candles WHERE exchange = 'kucoin') k
  ON m.symbol = k.symbol AND m."timestamp" >= k.kucoin_ts
WHERE m.symbol IN (SELECT symbol FROM clean_candles WHERE exchange = 'binance')
  AND m.symbol IN (SELECT symbol FROM clean_candles WHERE exchange = 'kucoin')
