-- requires: checked_rows, clean_candles, bars_1h, bars_4h, bars_1d, bars_1w, bars_1mth
-- Stored bars of every timeframe with a tf column.
SELECT '1h' AS tf, * FROM bars_1h
UNION ALL
SELECT '4h' AS tf, * FROM bars_4h
UNION ALL
SELECT '1d' AS tf, * FROM bars_1d
UNION ALL
SELECT '1w' AS tf, * FROM bars_1w
UNION ALL
SELECT '1mth' AS tf, * FROM bars_1mth
