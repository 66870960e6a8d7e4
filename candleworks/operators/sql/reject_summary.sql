-- requires: checked_rows
SELECT r.exchange, reason, date, count(*) AS rows, count(*) / any_value(t.n) AS share
FROM (SELECT exchange, unnest(reasons) AS reason, CAST(epoch_ms(ms) AS DATE) AS date FROM checked_rows) r
JOIN (SELECT exchange, count(*) AS n FROM raw_ohlc GROUP BY exchange) t ON r.exchange = t.exchange
GROUP BY r.exchange, reason, date
