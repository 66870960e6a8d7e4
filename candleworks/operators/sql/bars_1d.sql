-- requires: checked_rows, clean_candles
-- Bars of the 1d timeframe per symbol and exchange from the clean candles.
SELECT symbol, exchange, CAST(tf_time AS TIMESTAMP) AS tf_time,
       arg_min(open, "timestamp") AS open, max(high) AS high, min(low) AS low,
       arg_max(close, "timestamp") AS close, sum(volume) AS volume
FROM (SELECT *, date_trunc('day', epoch_ms("timestamp")) AS tf_time FROM clean_candles) c
GROUP BY symbol, exchange, tf_time
