"""Explicit schemas for every table the engine reads or writes.

Nothing is inferred: readers pass these schemas so a malformed file fails
loudly instead of silently changing column types.
"""

from pyspark.sql import types as T

RAW_OHLC = T.StructType([
    T.StructField("ingest_id", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("fetched_at", T.LongType()),
])

KLINE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("request_start", T.LongType()),
    T.StructField("fetched_at", T.LongType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

TRACKED_SERIES = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("base_asset", T.StringType()),
    T.StructField("quote_asset", T.StringType()),
    T.StructField("tick_size", T.DoubleType()),
    T.StructField("listed_at", T.TimestampType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("delisted_at", T.TimestampType()),
])

BACKFILL_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("range_start", T.LongType()),
    T.StructField("range_end", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("requested_by", T.StringType()),
])

EXCHANGE_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("range_start", T.LongType()),
    T.StructField("range_end", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("replied_at", T.LongType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

TABLES = {
    "exchange_replies": EXCHANGE_REPLIES,
    "raw_ohlc": RAW_OHLC,
    "standby_candles": RAW_OHLC,
    "kline_pages": KLINE_PAGES,
    "tracked_series": TRACKED_SERIES,
    "backfill_requests": BACKFILL_REQUESTS,
}

# The nine columns of a canonical candle, in table order.
CANDLE_COLUMNS = ["timestamp", "open", "high", "low", "close", "volume",
                  "symbol", "interval", "exchange"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
MEASURE_COLUMNS = ["open", "high", "low", "close", "volume"]
SERIES_KEY = ["symbol", "exchange"]

# Time-dimension columns, in table order; the last three are the flags that
# were added to the dimension after its first release.
DIM_BASE_COLUMNS = ["epoch", "utc_timestamp", "date", "year", "month", "day",
                    "hour", "minute", "iso_week", "weekday", "is_weekend", "session"]
DIM_FLAG_COLUMNS = ["is_london_killzone", "is_ny_killzone", "is_london_ny_overlap"]
DIM_COLUMNS = DIM_BASE_COLUMNS + DIM_FLAG_COLUMNS

BAR_COLUMNS = ["symbol", "exchange", "tf_time", "open", "high", "low", "close", "volume"]
GOLD_COLUMNS = BAR_COLUMNS + ["pct_change"]

# Columns of a decoded exchange candle: its page position plus the nine
# candle columns and the page's fetch time.
DECODED_COLUMNS = ["page_id", "pos"] + CANDLE_COLUMNS + ["fetched_at"]
