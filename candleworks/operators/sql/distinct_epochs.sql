SELECT DISTINCT "timestamp" FROM raw_ohlc WHERE "timestamp" IS NOT NULL
