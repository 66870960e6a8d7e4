"""Completeness and timeliness monitoring of the candle series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions import epochs
from candleworks.operators.validation import with_checks
from candleworks.schemas import SERIES_KEY

MINUTE_MS = epochs.MINUTE_MS


def _gap_rows(pairs: DataFrame) -> DataFrame:
    pairs = pairs.filter(F.col("a").isNotNull() & (F.col("b") - F.col("a") > F.lit(MINUTE_MS)))
    return pairs.select(
        *SERIES_KEY,
        (F.col("a") + F.lit(MINUTE_MS)).alias("gap_start"),
        (F.col("b") - F.lit(MINUTE_MS)).alias("gap_end"),
        (((F.col("b") - F.col("a")) / F.lit(MINUTE_MS)).cast("long") - F.lit(1)).alias("missing_count"),
    )


def _with_day(clean: DataFrame) -> DataFrame:
    day = F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(epochs.DAY_MS))
    return clean.select(*SERIES_KEY, "timestamp", day.alias("_day"))


def gaps_within_days(clean: DataFrame) -> DataFrame:
    """Gaps between consecutive candles of the same series and UTC day.

    The window is keyed by (series, day), so no task holds more than one
    series-day of candles (at most 1,440).
    """
    c = _with_day(clean)
    w = Window.partitionBy(*SERIES_KEY, "_day").orderBy("timestamp")
    return _gap_rows(c.select(*SERIES_KEY, F.lag("timestamp").over(w).alias("a"),
                              F.col("timestamp").alias("b")))


def day_summary(clean: DataFrame) -> DataFrame:
    """First and last candle of each series and UTC day."""
    return (clean.groupBy(*SERIES_KEY, epochs.utc_date(F.col("timestamp")).alias("candle_date"))
            .agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")))


def gaps_across_days(days: DataFrame) -> DataFrame:
    """Gaps between a series' last candle of one day and its first on the next day it trades.

    Input is one row per series and day (see :func:`day_summary`), so the
    per-series window sorts days, not candles.
    """
    w = Window.partitionBy(*SERIES_KEY).orderBy("candle_date")
    return _gap_rows(days.select(*SERIES_KEY, F.lag("last_ts").over(w).alias("a"),
                                 F.col("first_ts").alias("b")))


def missing_intervals(clean: DataFrame) -> DataFrame:
    """Runs of absent minutes between consecutive candles of each series.

    ``gap_start`` and ``gap_end`` are the first and last absent minutes.  A
    series is never sorted whole in one task: pairs inside a UTC day come
    from a window over (series, day) and pairs that straddle days from a
    window over the per-day first and last candles.
    """
    return gaps_within_days(clean).unionByName(gaps_across_days(day_summary(clean)))


def series_coverage_daily(clean: DataFrame) -> DataFrame:
    """Per series and UTC day: candles, share of the day's 1,440 minutes, range and volume."""
    return (clean.groupBy(*SERIES_KEY, epochs.utc_date(F.col("timestamp")).alias("date"))
            .agg(F.count(F.lit(1)).alias("candles"),
                 F.min("timestamp").alias("first_ts"),
                 F.max("timestamp").alias("last_ts"),
                 F.sum("volume").alias("volume"))
            .select(*SERIES_KEY, "date", "candles", (F.col("candles") / F.lit(1440)).alias("coverage"),
                    "first_ts", "last_ts", "volume"))


def gold_freshness(gold: DataFrame, clean: DataFrame) -> DataFrame:
    """How far the newest published bar of each series and timeframe trails its newest candle.

    ``gold`` holds published bars with their ``tf``.  Every series with a
    clean candle has one row per timeframe; without a published bar its
    ``newest_bar`` and ``lag_minutes`` are NULL.  ``is_current`` tells whether
    the newest candle lies within the newest bar's period.  Both sides are
    aggregated per series before they meet.
    """
    newest = gold.groupBy("tf", *SERIES_KEY).agg(F.max("tf_time").alias("newest_bar"))
    last = clean.groupBy(*SERIES_KEY).agg(F.max("timestamp").alias("last_ts"))
    per_tf = last.withColumn("tf", F.explode(F.array(*[F.lit(tf) for tf in epochs.TIMEFRAMES])))
    current = F.lit(None).cast("timestamp_ntz")
    for tf in epochs.TIMEFRAMES:
        current = F.when(F.col("tf") == F.lit(tf), epochs.wall_time(epochs.bucket_start(F.col("last_ts"), tf))).otherwise(current)
    # A difference of wall times is exact in every session time zone.
    lag = (epochs.wall_time(F.col("last_ts")) - F.col("newest_bar")).cast("interval minute").cast("long")
    return per_tf.join(newest, ["tf", *SERIES_KEY], "left").select(
        "tf", *SERIES_KEY, "newest_bar", "last_ts", lag.alias("lag_minutes"),
        F.coalesce(F.col("newest_bar") == current, F.lit(False)).alias("is_current"))


def exchange_minute_overlap(clean: DataFrame) -> DataFrame:
    """Per symbol and UTC day, minutes covered by both exchanges or by only one."""
    c = clean.filter(F.col("exchange").isin("binance", "kucoin"))
    per_minute = c.groupBy("symbol", "timestamp").agg(
        F.max(F.col("exchange") == F.lit("binance")).alias("b"),
        F.max(F.col("exchange") == F.lit("kucoin")).alias("k"))
    per_day = per_minute.groupBy("symbol", epochs.utc_date(F.col("timestamp")).alias("date")).agg(
        F.count_if(F.col("b") & F.col("k")).alias("both"),
        F.count_if(F.col("b") & ~F.col("k")).alias("binance_only"),
        F.count_if(F.col("k") & ~F.col("b")).alias("kucoin_only"))
    total = F.col("both") + F.col("binance_only") + F.col("kucoin_only")
    return per_day.select("symbol", "date", "both", "binance_only", "kucoin_only",
                          (F.col("both") / total).alias("overlap"))


def late_arrivals(raw: DataFrame, late_after_ms: int = 3_600_000) -> DataFrame:
    """How late valid one-minute copies land after their minute closes.

    ``delay = fetched_at - (ms + 60,000)``; a copy is late beyond
    ``late_after_ms`` (one hour by default).  Every valid copy counts, not
    only the first.
    """
    valid = (with_checks(raw).filter(F.col("is_valid") & (F.col("interval") == F.lit("1m")))
             .withColumn("delay", F.col("fetched_at") - (F.col("ms") + F.lit(MINUTE_MS))))
    return (valid.groupBy(*SERIES_KEY, epochs.utc_date(F.col("ms")).alias("date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("delay") > F.lit(late_after_ms)).alias("late_rows"),
                 F.max("delay").alias("max_delay_ms"))
            .select(*SERIES_KEY, "date", "rows", "late_rows", "max_delay_ms",
                    (F.col("late_rows") / F.col("rows")).alias("late_share")))


def merge_delivery_hours(hours: DataFrame, *also: str) -> DataFrame:
    """One row per series and hour from any number of partial ones; order and repeats don't matter."""
    return hours.groupBy(*SERIES_KEY, "hour_ms", *also).agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))


def delivery_hours(raw: DataFrame) -> DataFrame:
    """First and last delivery of a valid one-minute candle per series and UTC hour of arrival.

    Rows with a NULL series hold the first and last arrival of any raw row.  A
    silence of over an hour always spans hours, so these two times are enough to find it.
    """
    at = F.col("fetched_at")
    arrived = raw.filter(at.isNotNull()).withColumns({"hour_ms": epochs.bucket_start(at, "1h"), "first_at": at, "last_at": at})
    valid = with_checks(arrived).filter(F.col("is_valid") & (F.col("interval") == F.lit("1m")))
    columns = ["hour_ms", "first_at", "last_at"]
    none = F.lit(None).cast("string")
    everything = arrived.select(none.alias("symbol"), none.alias("exchange"), *columns)
    return merge_delivery_hours(valid.select(*SERIES_KEY, *columns).unionByName(everything))


def silences(hours: DataFrame, series: DataFrame, silence_ms: int = 3_600_000) -> DataFrame:
    """Stretches without a delivery longer than ``silence_ms``, per active series.

    ``hours`` is what :func:`delivery_hours` gives.  Watching starts with the first
    arrival of any row and ends with the newest.  ``cleared_at`` is the delivery
    that ended a silence, NULL if none did.
    """
    watch = hours.filter(F.col("symbol").isNull()).agg(F.min("first_at").alias("start"), F.max("last_at").alias("end")).first()
    active = series.filter(F.col("is_active")).select("series_id", *SERIES_KEY)
    start, end = (F.lit(watch[name]).cast("long") for name in ("start", "end"))
    edge = lambda at, is_end: active.select("series_id", *SERIES_KEY, at.alias("first_at"), at.alias("last_at"), F.lit(is_end).alias("is_end"))
    seen = active.join(hours.select(*SERIES_KEY, "first_at", "last_at"), SERIES_KEY).withColumn("is_end", F.lit(False))
    points = seen.unionByName(edge(start, False)).unionByName(edge(end, True))
    order = Window.partitionBy("series_id").orderBy("first_at", "is_end", "last_at")
    stretches = points.withColumn("silent_from", F.lag("last_at").over(order)).filter(F.col("first_at") - F.col("silent_from") > F.lit(silence_ms))
    return stretches.select("series_id", *SERIES_KEY, "silent_from", (F.col("silent_from") + F.lit(silence_ms)).alias("raised_at"),
                            F.when(~F.col("is_end"), F.col("first_at")).alias("cleared_at"))
