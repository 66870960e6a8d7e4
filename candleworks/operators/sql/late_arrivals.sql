-- requires: checked_rows
SELECT symbol, exchange, CAST(epoch_ms(ms) AS DATE) AS date, count(*) AS rows,
       count(*) FILTER (WHERE fetched_at - (ms + 60000) > 3600000) AS late_rows,
       max(fetched_at - (ms + 60000)) AS max_delay_ms,
       count(*) FILTER (WHERE fetched_at - (ms + 60000) > 3600000) / count(*) AS late_share
FROM checked_rows WHERE is_valid AND "interval" = '1m' GROUP BY ALL
