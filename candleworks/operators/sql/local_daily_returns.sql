-- requires: checked_rows, clean_candles
-- Daily bars on UTC+8 calendar days with returns.
SELECT symbol, exchange, tf_time, open, high, low, close, volume,
       CASE WHEN prev = 0 THEN NULL ELSE (close - prev) / prev END AS pct_change
FROM (
  SELECT *, lag(close) OVER (PARTITION BY symbol, exchange ORDER BY tf_time) AS prev
  FROM (
    SELECT symbol, exchange, date_trunc('day', epoch_ms("timestamp" + 28800000)) AS tf_time,
           arg_min(open, "timestamp") AS open, max(high) AS high, min(low) AS low,
           arg_max(close, "timestamp") AS close, sum(volume) AS volume
    FROM clean_candles GROUP BY ALL
  ) b
) r
