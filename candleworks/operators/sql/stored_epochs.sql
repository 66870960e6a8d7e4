-- Distinct stored timestamps with their epoch-ms value.
SELECT "timestamp" AS epoch,
       CASE WHEN "timestamp" > 10000000000 THEN 'ms' ELSE 's' END AS unit,
       CASE WHEN "timestamp" > 10000000000 THEN "timestamp" ELSE "timestamp" * 1000 END AS ms
FROM (SELECT DISTINCT "timestamp" FROM raw_ohlc WHERE "timestamp" IS NOT NULL) t
