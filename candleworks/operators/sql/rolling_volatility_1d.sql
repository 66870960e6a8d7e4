-- requires: checked_rows, clean_candles, bars_1d, returns_1d
SELECT symbol, exchange, tf_time,
       CAST(count(pct_change) OVER w AS INT) AS n, avg(pct_change) OVER w AS mean_30,
       stddev_samp(pct_change) OVER w AS vol_30
FROM returns_1d
WINDOW w AS (PARTITION BY symbol, exchange ORDER BY tf_time ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
