-- requires: checked_rows, clean_candles
SELECT symbol, exchange, CAST(epoch_ms("timestamp") AS DATE) AS date, count(*) AS candles,
       count(*) / 1440 AS coverage, min("timestamp") AS first_ts, max("timestamp") AS last_ts, sum(volume) AS volume
FROM clean_candles GROUP BY ALL
