SELECT DISTINCT page_id, exchange, symbol, fetched_at, 'bad_page' AS reason, detail
FROM (
  SELECT *,
    CASE WHEN http_status IS NULL THEN 'no_response'
         WHEN http_status <> 200 THEN 'http_error'
         WHEN body IS NULL THEN 'no_body'
         WHEN exchange IS NULL OR exchange NOT IN ('binance', 'kucoin') THEN 'unparsable'
         WHEN NOT json_valid(body) THEN 'unparsable'
         WHEN exchange = 'binance' AND (json_type(CAST(body AS JSON)) <> 'ARRAY'
              OR len(list_filter(CAST(CAST(body AS JSON) AS JSON[]), lambda x: json_type(x) <> 'ARRAY')) > 0)
           THEN 'unparsable'
         WHEN exchange = 'kucoin' AND (json_type(CAST(body AS JSON)) <> 'OBJECT'
              OR coalesce(json_type(CAST(body AS JSON) -> '$.code'), '') <> 'VARCHAR')
           THEN 'unparsable'
         WHEN exchange = 'kucoin' AND (CAST(body AS JSON) ->> '$.code' <> '200000'
              OR coalesce(json_type(CAST(body AS JSON) -> '$.data'), '') <> 'ARRAY'
              OR len(list_filter(CAST(CAST(body AS JSON) -> '$.data' AS JSON[]), lambda x: json_type(x) <> 'ARRAY')) > 0)
           THEN 'envelope_error'
    END AS detail
  FROM kline_pages
) t
WHERE detail IS NOT NULL
