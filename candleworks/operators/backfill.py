"""Backfill planning: merge requested ranges and explode them into page-sized requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.exchanges import request_time, setting
from candleworks.operators.ranges import minutes_inside
from candleworks.operators.watermarks import request_symbol

MINUTE_MS = 60_000


def page_ms() -> Column:
    """The time one page of the row's exchange covers; NULL when the exchange is unknown."""
    return setting(lambda e: e.page_minutes, "long") * F.lit(MINUTE_MS)


def explode_pages(ranges: DataFrame, series: DataFrame) -> DataFrame:
    """Tile ``(request_id, series_id, lo, hi)`` ranges with exchange-sized pages.

    A range covers the minute starts ``m`` with ``lo <= m < hi``; pages of
    the series' exchange size tile it from the first such minute, the last
    one cut at the range end.  Ranges without a minute give no page.
    """
    first = F.ceil(F.col("lo") / F.lit(MINUTE_MS)).cast("long") * F.lit(MINUTE_MS)
    last_start = F.floor((F.col("hi") - F.lit(1)) / F.lit(MINUTE_MS)).cast("long") * F.lit(MINUTE_MS)
    spans = ranges.select("request_id", "series_id", first.alias("f"),
                          (last_start + F.lit(MINUTE_MS)).alias("e"))
    reg = series.select("series_id", "exchange", "symbol", "base_asset", "quote_asset")
    j = (spans.filter(F.col("f") < F.col("e")).join(reg, "series_id")
         .withColumn("step", page_ms())
         .filter(F.col("step").isNotNull()))
    n_pages = F.ceil((F.col("e") - F.col("f")) / F.col("step")).cast("int")
    pages = j.withColumn("page_no", F.explode(F.sequence(F.lit(0), n_pages - F.lit(1))))
    pages = pages.withColumn("page_start", F.col("f") + F.col("page_no").cast("long") * F.col("step"))
    return pages.select(
        "request_id", "series_id", F.col("page_no").cast("int").alias("page_no"), "exchange", "symbol",
        request_symbol().alias("request_symbol"),
        "page_start",
        F.least(F.col("page_start") + F.col("step"), F.col("e")).alias("page_end"),
        request_time(F.col("page_start")).alias("start_param"),
    )


def plan_backfill_pages(requests: DataFrame, series: DataFrame, open_end_ms: int) -> DataFrame:
    """One row per page of every requested backfill range.

    Requests with equal ``(series_id, range_start, range_end)`` count once,
    under the lowest ``request_id``.  A NULL end means ``open_end_ms``; a
    reversed range is swapped.
    """
    uniq = (requests.groupBy("series_id", "range_start", "range_end")
            .agg(F.min("request_id").alias("request_id")))
    end0 = F.coalesce(F.col("range_end"), F.lit(open_end_ms))
    ranges = uniq.select("request_id", "series_id",
                         F.least(F.col("range_start"), end0).alias("lo"),
                         F.greatest(F.col("range_start"), end0).alias("hi"))
    return explode_pages(ranges, series).drop("symbol")


def plan_catch_up_pages(series: DataFrame, latest: DataFrame, now_ms: int) -> DataFrame:
    """Pages from each active series' newest stored candle up to ``now_ms``.

    ``latest`` holds ``(symbol, exchange, last_ts)``.  A series with history
    resumes at the minute after its newest candle; one without history
    starts at its listing time, or with the newest page when that is unknown.  Every page is independent, so
    the whole gap is fetched in one parallel round instead of one request
    after another.
    """
    active = series.filter(F.col("is_active"))
    j = active.join(latest, ["symbol", "exchange"], "left")
    listed_ms = (F.unix_micros(F.col("listed_at")) / F.lit(1000)).cast("long")
    lo = F.coalesce(F.col("last_ts") + F.lit(MINUTE_MS), listed_ms, F.lit(now_ms) - page_ms())
    ranges = (j.select(F.col("series_id").alias("request_id"), "series_id", lo.alias("lo"),
                       F.lit(now_ms).cast("long").alias("hi"))
              .filter(F.col("lo").isNotNull()))
    return explode_pages(ranges, series)


def requested_runs(requests: DataFrame, open_end_ms: int) -> DataFrame:
    """Runs of consecutive requested minutes per series, with the number of requests in each.

    A sweep in start order finds the runs: a request opens a new one when it
    starts after everything before it has ended.  Only requests are sorted.
    """
    end = F.coalesce(F.col("range_end"), F.lit(open_end_ms))
    minute_at = lambda ms: F.ceil(ms / F.lit(MINUTE_MS)).cast("long") * F.lit(MINUTE_MS)
    asked = requests.select("series_id", minute_at(F.least("range_start", end)).alias("lo"),
                            minute_at(F.greatest("range_start", end)).alias("hi")).filter(F.col("lo") < F.col("hi"))
    sweep = Window.partitionBy("series_id").orderBy("lo", "hi")
    reached = F.max("hi").over(sweep.rowsBetween(Window.unboundedPreceding, -1))
    return (asked.withColumn("opens", F.coalesce(F.col("lo") > reached, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("opens").over(sweep.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("series_id", "run").agg(F.min("lo").alias("range_start"), F.max("hi").alias("range_end"),
                                             F.count(F.lit(1)).alias("requests")).drop("run"))


def merge_requests(requests: DataFrame, series: DataFrame, clean: DataFrame, open_end_ms: int) -> DataFrame:
    """The fewest ranges that cover all requests, so that no minute is asked for twice.

    One row per series and run of consecutive requested minutes: overlapping,
    touching and repeated requests become one.  ``requests`` counts them,
    ``stored`` the run's minutes with a clean candle, ``pages`` the requests it
    takes (NULL for an exchange without an entry).  A NULL end means
    ``open_end_ms`` and a reversed range is swapped; requests without a minute
    or of unknown series are left out.
    """
    minute = F.lit(MINUTE_MS)
    runs = requested_runs(requests, open_end_ms)
    runs = runs.join(series.select("series_id", "symbol", "exchange"), "series_id")
    run = ["series_id", "range_start"]
    stored = minutes_inside(runs, clean).groupBy(*run).agg(F.count(F.lit(1)).alias("stored"))
    minutes = ((F.col("range_end") - F.col("range_start")) / minute).cast("long")
    return runs.join(stored, run, "left").select(
        "series_id", F.col("range_start").alias("run_start"), F.col("range_end").alias("run_end"), "requests",
        minutes.alias("minutes"), F.coalesce("stored", F.lit(0)).cast("long").alias("stored"),
        F.ceil(minutes * minute / page_ms()).cast("long").alias("pages"))
