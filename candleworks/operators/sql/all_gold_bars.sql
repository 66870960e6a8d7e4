-- requires: checked_rows, clean_candles, bars_1h, bars_4h, bars_1d, bars_1w, bars_1mth, returns_1h, returns_4h, returns_1d, returns_1w, returns_1mth
-- Gold bars of every timeframe with returns and a tf column.
SELECT '1h' AS tf, * EXCLUDE (prev) FROM returns_1h
UNION ALL
SELECT '4h' AS tf, * EXCLUDE (prev) FROM returns_4h
UNION ALL
SELECT '1d' AS tf, * EXCLUDE (prev) FROM returns_1d
UNION ALL
SELECT '1w' AS tf, * EXCLUDE (prev) FROM returns_1w
UNION ALL
SELECT '1mth' AS tf, * EXCLUDE (prev) FROM returns_1mth
