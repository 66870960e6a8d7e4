-- requires: checked_rows, clean_candles, bars_1d
-- Bars of the 1d timeframe with the return over the previous existing bar.
SELECT *, CASE WHEN prev = 0 THEN NULL ELSE (close - prev) / prev END AS pct_change
FROM (SELECT *, lag(close) OVER (PARTITION BY symbol, exchange ORDER BY tf_time) AS prev FROM bars_1d) b
