"""Resampling one-minute candles into bars, and close-to-close returns.

Every timeframe is built directly from one-minute candles with one grouped
aggregation (partial aggregation map-side, one shuffle on the bar key).
Buckets are half-open, labelled by their start, and computed on epoch
milliseconds so they never depend on the session time zone.  Exchanges are
never blended: the series key is ``(symbol, exchange)`` as stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions import epochs
from candleworks.schemas import BAR_COLUMNS, GOLD_COLUMNS, SERIES_KEY


def _aggregate(candles: DataFrame, bucket: Column, label: Column | None = None) -> DataFrame:
    grouped = candles.withColumn("_b", bucket).groupBy(*SERIES_KEY, "_b").agg(
        F.min_by("open", "timestamp").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "timestamp").alias("close"),
        F.sum("volume").alias("volume"),
    )
    tf_time = epochs.wall_time(F.col("_b") if label is None else label)
    return grouped.select(*SERIES_KEY, tf_time.alias("tf_time"), *BAR_COLUMNS[3:])


def resample(candles: DataFrame, timeframe: str) -> DataFrame:
    """Bars of one timeframe: open of the earliest candle, close of the latest,
    highest high, lowest low and summed volume, per series and bucket."""
    return _aggregate(candles, epochs.bucket_start(F.col("timestamp"), timeframe))


def resample_local_days(candles: DataFrame, utc_offset_minutes: int) -> DataFrame:
    """Daily bars on local calendar days of a fixed UTC offset.

    ``tf_time`` is the local midnight as a wall time.
    """
    start = epochs.local_day_start(F.col("timestamp"), utc_offset_minutes)
    label = F.col("_b") + F.lit(utc_offset_minutes * epochs.MINUTE_MS)
    return _aggregate(candles, start, label)


def with_returns(bars: DataFrame, partition: tuple[str, ...] = tuple(SERIES_KEY)) -> DataFrame:
    """Add ``pct_change = (close - prev) / prev`` over the previous existing bar.

    ``prev`` is the previous bar of the same series however long the gap; the
    result is a fraction, NULL for a series' first bar and when ``prev`` is 0.
    Only bars are sorted here, never candles.
    """
    w = Window.partitionBy(*partition).orderBy("tf_time")
    prev = F.lag("close").over(w)
    return bars.withColumn("pct_change", F.try_divide(F.col("close") - prev, prev))


def changed_bars(new: DataFrame, old: DataFrame) -> DataFrame:
    """Bars of ``new`` that ``old`` lacks (change ``new``) or holds with other values (``changed``).

    Volumes are sums that may have been added in another order, so those
    within a billionth of each other count as equal.  The old values come
    along as ``old_<column>``.
    """
    key, measures = BAR_COLUMNS[:3], BAR_COLUMNS[3:]
    old = old.select(*key, F.lit(True).alias("_known"), *[F.col(c).alias(f"old_{c}") for c in measures])
    volume, before = F.col("volume"), F.col("old_volume")
    same = (volume == before) | (F.abs(volume - before) <= F.lit(1e-9) * F.greatest(F.abs(volume), F.abs(before)))
    for c in measures[:-1]:
        same = same & (F.col(c) == F.col(f"old_{c}"))
    change = F.when(F.col("_known").isNull(), F.lit("new")).when(~same, F.lit("changed"))
    return (new.join(old, key, "left").withColumn("change", change)
            .filter(F.col("change").isNotNull()).drop("_known"))


def all_timeframes(candles: DataFrame) -> DataFrame:
    """Bars of every timeframe together, with a leading ``tf`` column."""
    parts = [resample(candles, tf).select(F.lit(tf).alias("tf"), *BAR_COLUMNS)
             for tf in epochs.TIMEFRAMES]
    return reduce(DataFrame.unionByName, parts)


def gold_bars(bars_with_tf: DataFrame) -> DataFrame:
    """Returns per timeframe over bars that carry a ``tf`` column."""
    return with_returns(bars_with_tf, ("tf", *SERIES_KEY)).select("tf", *GOLD_COLUMNS)
