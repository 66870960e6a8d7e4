"""Replies to range requests: which answer counts, and which minutes it brings back.

A window is a time range asked of one series: ``(exchange, symbol, range_start,
range_end)``, end excluded.  An exchange may need several attempts; each gives a
reply, good or failed, and the first good one answers the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.exchanges import request_time, setting
from candleworks.functions import epochs
from candleworks.operators.decode import page_outcomes
from candleworks.operators.ranges import minutes_inside
from candleworks.operators.watermarks import request_symbol
from candleworks.schemas import KLINE_PAGES, SERIES_KEY

WINDOW = ["exchange", "symbol", "range_start", "range_end"]
ATTEMPTS = 3


def as_pages(replies: DataFrame) -> DataFrame:
    """Replies as landed pages: the reply's id, its range start and the time it came."""
    return replies.withColumns({"page_id": F.col("reply_id"), "request_start": F.col("range_start"),
                                "fetched_at": F.col("replied_at")})


def tried_replies(replies: DataFrame, attempts: int = ATTEMPTS) -> DataFrame:
    """The replies that were needed: by attempt, then id, up to the first good one.

    Adds ``tried`` (1 for a window's first reply), ``good`` and ``candles``; bodies
    are read where they lie and never shuffled.
    """
    asked = as_pages(replies.filter(F.col("attempt").between(1, attempts)))
    order = Window.partitionBy(*WINDOW).orderBy("attempt", "reply_id")
    ranked = (page_outcomes(asked).withColumn("good", F.col("detail").isNull())
              .withColumn("tried", F.row_number().over(order))
              .withColumn("answered", F.min(F.when(F.col("good"), F.col("tried"))).over(Window.partitionBy(*WINDOW))))
    return (ranked.filter(F.col("answered").isNull() | (F.col("tried") <= F.col("answered")))
            .select(*WINDOW, "reply_id", "tried", "good", "candles"))


def window_outcomes(tried: DataFrame) -> DataFrame:
    """One row per window: attempts made, the good reply's id (NULL if none) and its candles."""
    good = F.when(F.col("good"), F.col("reply_id"))
    return tried.groupBy(*WINDOW).agg(
        F.max("tried").cast("int").alias("attempts"), F.max(good).alias("reply_id"),
        F.coalesce(F.max(F.when(F.col("good"), F.col("candles"))), F.lit(0).cast("long")).alias("candles"))


def missing_minutes(windows: DataFrame, clean: DataFrame) -> DataFrame:
    """Windows that lack candles, with the number ``missing``."""
    stored = minutes_inside(windows.select(*WINDOW), clean).groupBy(*WINDOW).agg(F.count(F.lit(1)).alias("stored"))
    minute = F.lit(epochs.MINUTE_MS)
    length = F.ceil(F.col("range_end") / minute) - F.ceil(F.col("range_start") / minute)
    return (windows.select(*WINDOW).join(stored, WINDOW, "left")
            .withColumn("missing", (length - F.coalesce("stored", F.lit(0))).cast("long"))
            .filter(F.col("missing") > 0).drop("stored"))


def range_requests(windows: DataFrame, series: DataFrame) -> DataFrame:
    """Request parameters of each window of a registered series."""
    registered = series.select(*SERIES_KEY, "base_asset", "quote_asset").dropDuplicates(SERIES_KEY)
    return windows.join(registered, SERIES_KEY).select(
        *WINDOW, request_symbol().alias("request_symbol"), setting(lambda e: e.interval, "string").alias("interval_param"),
        setting(lambda e: e.page_limit, "int").alias("page_limit"), request_time(F.col("range_start")).alias("start_param"),
        request_time(F.col("range_end") - F.lit(1)).alias("end_param"))


def recorded(replies: DataFrame):
    """A range fetcher that answers from recorded replies.

    A request without a start gets all that the series' exchange has recorded.
    """
    def fetch(requests: DataFrame) -> DataFrame:
        asked = requests.select(*[F.col(c).alias(f"_{c}") for c in WINDOW])
        same_range = F.col("_range_start").isNull() | (
            (F.col("_range_start") == F.col("range_start")) & (F.col("_range_end") == F.col("range_end")))
        match = (F.col("_exchange") == F.col("exchange")) & (F.col("_symbol") == F.col("symbol")) & same_range
        return replies.join(asked, match, "left_semi")
    return fetch


def landed_pages(replies: DataFrame, tried: DataFrame) -> DataFrame:
    """The pages to land: every reply that was needed, with its body."""
    return as_pages(replies.join(tried.select("reply_id"), "reply_id", "left_semi")).select(*KLINE_PAGES.fieldNames())
