-- requires: checked_rows
SELECT ms AS "timestamp", symbol, "interval", exchange, count(*) AS copies,
       count(DISTINCT (open, high, low, close, volume)) AS variants,
       min(ingest_id) AS first_ingest_id,
       min(CASE WHEN is_valid THEN ingest_id END) AS kept_ingest_id
FROM checked_rows WHERE "timestamp" IS NOT NULL
GROUP BY ms, symbol, "interval", exchange
HAVING count(DISTINCT (open, high, low, close, volume)) >= 2
