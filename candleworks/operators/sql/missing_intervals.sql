-- requires: checked_rows, clean_candles
SELECT symbol, exchange, a + 60000 AS gap_start, b - 60000 AS gap_end, (b - a) // 60000 - 1 AS missing_count
FROM (SELECT symbol, exchange, lag("timestamp") OVER (PARTITION BY symbol, exchange ORDER BY "timestamp") AS a,
             "timestamp" AS b FROM clean_candles) t
WHERE a IS NOT NULL AND b - a > 60000
