-- requires: landed_pages, page_elements, decoded_candles
-- Decoded candles with the candle checks applied, using each page's fetch time.
SELECT *, len(reasons) = 0 AS is_valid FROM (
  SELECT *,
    list_filter([
      CASE WHEN "timestamp" IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
                OR volume IS NULL OR symbol IS NULL THEN 'missing_field' END,
      CASE WHEN (open IS NOT NULL AND NOT isfinite(open)) OR (high IS NOT NULL AND NOT isfinite(high))
             OR (low IS NOT NULL AND NOT isfinite(low)) OR (close IS NOT NULL AND NOT isfinite(close))
             OR (volume IS NOT NULL AND NOT isfinite(volume)) THEN 'non_finite' END,
      CASE WHEN (isfinite(open) AND open < 0) OR (isfinite(high) AND high < 0) OR (isfinite(low) AND low < 0)
             OR (isfinite(close) AND close < 0) OR (isfinite(volume) AND volume < 0) THEN 'negative' END,
      CASE WHEN isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
             AND (high < greatest(open, close) OR low > least(open, close)) THEN 'bad_range' END,
      CASE WHEN "timestamp" IS NOT NULL AND "timestamp" % 60000 <> 0 THEN 'misaligned' END,
      CASE WHEN "timestamp" IS NOT NULL AND fetched_at < "timestamp" + 60000 THEN 'incomplete' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM decoded_candles
) c
