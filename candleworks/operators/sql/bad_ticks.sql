-- requires: checked_rows, clean_candles
-- Candles whose close lies a fifth above or below the medians of their five neighbours on both sides.
SELECT "timestamp", symbol, exchange, close, before, after, ingest_id
FROM (SELECT *, median(close) OVER (PARTITION BY symbol, exchange ORDER BY "timestamp" ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS before,
             median(close) OVER (PARTITION BY symbol, exchange ORDER BY "timestamp" ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS after
      FROM clean_candles) c
WHERE (close > 1.2 * before AND close > 1.2 * after) OR (close < 0.8 * before AND close < 0.8 * after)
