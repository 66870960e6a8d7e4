-- requires: checked_rows, clean_candles, dim_time, enriched_candles
SELECT symbol, exchange, weekday, hour, count(*) AS candles, avg(volume) AS avg_volume,
       avg(CASE WHEN open > 0 THEN (high - low) / open END) AS avg_range,
       count(*) FILTER (WHERE is_london_killzone OR is_ny_killzone) AS killzone_candles
FROM enriched_candles GROUP BY ALL
