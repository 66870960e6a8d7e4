-- requires: checked_rows, clean_candles, dim_time, enriched_candles
SELECT symbol, exchange, date, session, close, CASE WHEN prev <> 0 THEN (close - prev) / prev END AS pct_change
FROM (
  SELECT *, lag(close) OVER (PARTITION BY symbol, exchange ORDER BY last_ts) AS prev
  FROM (SELECT symbol, exchange, date, session, arg_max(close, "timestamp") AS close, max("timestamp") AS last_ts
        FROM enriched_candles GROUP BY ALL) s
) t
