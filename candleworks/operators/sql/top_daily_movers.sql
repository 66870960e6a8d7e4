-- requires: checked_rows, clean_candles, bars_1d, returns_1d
SELECT tf_time AS day, CAST(rk AS INT) AS rank, symbol, exchange, close, pct_change
FROM (SELECT *, row_number() OVER (PARTITION BY tf_time ORDER BY abs(pct_change) DESC, symbol, exchange) AS rk
      FROM returns_1d WHERE pct_change IS NOT NULL) t
WHERE rk <= 5
