-- Raw candle rows with their epoch-ms value, rejection reasons and validity.
SELECT *, len(reasons) = 0 AS is_valid
FROM (
  SELECT *,
    list_filter([
      CASE WHEN ms IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
                OR volume IS NULL OR symbol IS NULL OR "interval" IS NULL OR exchange IS NULL
           THEN 'missing_field' END,
      CASE WHEN (open IS NOT NULL AND (isnan(open) OR isinf(open)))
             OR (high IS NOT NULL AND (isnan(high) OR isinf(high)))
             OR (low IS NOT NULL AND (isnan(low) OR isinf(low)))
             OR (close IS NOT NULL AND (isnan(close) OR isinf(close)))
             OR (volume IS NOT NULL AND (isnan(volume) OR isinf(volume)))
           THEN 'non_finite' END,
      CASE WHEN (isfinite(open) AND open < 0) OR (isfinite(high) AND high < 0)
             OR (isfinite(low) AND low < 0) OR (isfinite(close) AND close < 0)
             OR (isfinite(volume) AND volume < 0)
           THEN 'negative' END,
      CASE WHEN isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
             AND (high < greatest(open, close) OR low > least(open, close))
           THEN 'bad_range' END,
      CASE WHEN "interval" IS NOT NULL AND len_ms IS NULL THEN 'bad_interval' END,
      CASE WHEN ms IS NOT NULL AND len_ms IS NOT NULL AND ms % len_ms <> 0 THEN 'misaligned' END,
      CASE WHEN ms IS NOT NULL AND len_ms IS NOT NULL AND fetched_at < ms + len_ms THEN 'incomplete' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM (
    SELECT *,
      CASE WHEN "timestamp" > 10000000000 THEN "timestamp" ELSE "timestamp" * 1000 END AS ms,
      CASE "interval" WHEN '1m' THEN 60000 WHEN '5m' THEN 300000 END AS len_ms
    FROM raw_ohlc
  ) r
) c
