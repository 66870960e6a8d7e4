-- requires: checked_rows, clean_candles, landed_pages, page_elements, decoded_candles, checked_decoded, appended_bronze, quarantine_pages
SELECT p.exchange, p.symbol, p.pages, coalesce(q.failed_pages, 0) AS failed_pages,
       coalesce(r.received, 0) AS received, coalesce(r.rejected, 0) AS rejected,
       coalesce(r.received, 0) - coalesce(r.rejected, 0) - coalesce(i.inserted, 0) AS duplicate,
       coalesce(i.inserted, 0) AS inserted
FROM (SELECT exchange, symbol, count(DISTINCT page_id) AS pages FROM kline_pages GROUP BY ALL) p
LEFT JOIN (
  SELECT exchange, symbol, count(DISTINCT page_id) AS failed_pages FROM quarantine_pages GROUP BY ALL
) q USING (exchange, symbol)
LEFT JOIN (SELECT exchange, symbol, count(*) AS received, count(*) FILTER (WHERE NOT is_valid) AS rejected
           FROM checked_decoded GROUP BY ALL) r USING (exchange, symbol)
LEFT JOIN (SELECT exchange, symbol, count(*) AS inserted FROM appended_bronze GROUP BY ALL) i USING (exchange, symbol)
