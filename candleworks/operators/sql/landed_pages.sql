-- One copy of each landed page that got HTTP 200 with a JSON body.
SELECT DISTINCT page_id, exchange, symbol, fetched_at, CAST(body AS JSON) AS j
FROM kline_pages
WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
