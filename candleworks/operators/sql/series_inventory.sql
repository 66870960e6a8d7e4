-- requires: checked_rows
SELECT symbol, "interval", exchange, count(*) AS rows, count(*) FILTER (WHERE is_valid) AS valid_rows,
       count(DISTINCT ms) AS keys, min(ms) FILTER (WHERE is_valid) AS first_ms,
       max(ms) FILTER (WHERE is_valid) AS last_ms,
       count(*) / (SELECT count(*) FROM raw_ohlc) AS share
FROM checked_rows GROUP BY symbol, "interval", exchange
