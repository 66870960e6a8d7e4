"""Candles seen beside their neighbours in time: last known prices and price spikes.

Both need the candles next to a minute, however long ago they came.  No series is
sorted whole in one task: candles are ordered within a UTC day, and what a day needs
from its neighbours comes from per-day summaries of a few candles each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions import epochs
from candleworks.schemas import SERIES_KEY


def _day(timestamp: str = "timestamp") -> Column:
    return F.floor(F.col(timestamp) / F.lit(epochs.DAY_MS)).alias("day")


def align_exchanges(clean: DataFrame, base: str = "binance", other: str = "kucoin") -> DataFrame:
    """Both exchanges' closes of a symbol at every minute that either traded, each as last known then.

    ``<exchange>_age`` is the age of that close in minutes, 0 for the same
    minute; close and age are NULL before an exchange's first candle.
    ``spread_rel`` is (other - base) / base.  Only symbols with candles on both
    exchanges are kept.  Later candles never change a row.
    """
    of = lambda exchange: F.when(F.col("exchange") == F.lit(exchange), F.struct("timestamp", "close"))
    minutes = (clean.filter(F.col("exchange").isin(base, other)).groupBy("symbol", _day(), "timestamp")
               .agg(F.max(of(base)).alias("base"), F.max(of(other)).alias("other")))
    days = minutes.groupBy("symbol", "day").agg(F.max("base").alias("base"), F.max("other").alias("other"))
    whole = Window.partitionBy("symbol")
    earlier = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # Structs compare by time first, so the maximum is the latest candle.
    carried = days.select("symbol", "day", F.max("base").over(earlier).alias("base_before"), F.max("other").over(earlier).alias("other_before"),
                          (F.count("base").over(whole) > 0).alias("has_base"), (F.count("other").over(whole) > 0).alias("has_other"))
    so_far = Window.partitionBy("symbol", "day").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    known = (minutes.select("symbol", "day", "timestamp", F.max("base").over(so_far).alias("base"), F.max("other").over(so_far).alias("other"))
             .join(carried.filter("has_base AND has_other"), ["symbol", "day"])
             .withColumns({c: F.coalesce(c, f"{c}_before") for c in ("base", "other")}))
    age = lambda c: ((F.col("timestamp") - F.col(f"{c}.timestamp")) / F.lit(epochs.MINUTE_MS)).cast("long")
    base_close, other_close = F.col("base.close"), F.col("other.close")
    return known.select("symbol", "timestamp", base_close.alias(f"{base}_close"), age("base").alias(f"{base}_age"),
                        other_close.alias(f"{other}_close"), age("other").alias(f"{other}_age"),
                        F.try_divide(other_close - base_close, base_close).alias("spread_rel"))


def _with_halo(clean: DataFrame, reach: int) -> DataFrame:
    """Each series-day with up to ``reach`` candles of the days before and after it, marked ``halo``."""
    key = [*SERIES_KEY, "day"]
    candles = clean.select(*SERIES_KEY, _day(), "timestamp", "close", "ingest_id")
    first, last = Window.partitionBy(*key).orderBy("timestamp"), Window.partitionBy(*key).orderBy(F.desc("timestamp"))
    edge = lambda order: (candles.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= reach)
                          .groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("timestamp", "close"))).alias("edge")))
    days = edge(first).withColumnRenamed("edge", "head").join(edge(last).withColumnRenamed("edge", "tail"), key)
    # Every day listed has a candle, so `reach` days on either side hold enough.
    near = Window.partitionBy(*SERIES_KEY).orderBy("day")
    around = days.select(*key, F.flatten(F.collect_list("tail").over(near.rowsBetween(-reach, -1))).alias("before"),
                         F.flatten(F.collect_list("head").over(near.rowsBetween(1, reach))).alias("after"))
    latest = F.slice("before", F.greatest(F.lit(1), F.size("before") - reach + 1), reach)
    halo = around.select(*key, F.explode(F.concat(latest, F.slice("after", 1, reach))).alias("c"))
    halo = halo.select(*key, "c.timestamp", "c.close", F.lit(None).cast("long").alias("ingest_id"), F.lit(True).alias("halo"))
    return candles.withColumn("halo", F.lit(False)).unionByName(halo)


def _median(values: Column) -> Column:
    ordered, n = F.sort_array(values), F.size(values)
    at = lambda k: F.get(ordered, F.floor(k).cast("int"))
    return F.when(n > 0, (at((n - 1) / 2) + at(n / 2)) / 2)


def bad_ticks(clean: DataFrame, reach: int = 5, jump: float = 0.2) -> DataFrame:
    """Candles whose close jumps away and straight back.

    ``before`` and ``after`` are the median closes of the ``reach`` candles on
    either side, fewer near a series' ends.  A candle is suspect when its close
    lies more than ``jump`` above both or below both, so a lasting move to a new
    price is not.  Suspects count in the medians like any candle.
    """
    order = Window.partitionBy(*SERIES_KEY, "day").orderBy("timestamp")
    around = _with_halo(clean, reach).select(
        "timestamp", *SERIES_KEY, "close", "ingest_id", "halo",
        F.collect_list("close").over(order.rowsBetween(-reach, -1)).alias("earlier"),
        F.collect_list("close").over(order.rowsBetween(1, reach)).alias("later"))
    judged = around.filter(~F.col("halo")).select("timestamp", *SERIES_KEY, "close", _median(F.col("earlier")).alias("before"),
                                                  _median(F.col("later")).alias("after"), "ingest_id")
    above = (F.col("close") > (1 + jump) * F.col("before")) & (F.col("close") > (1 + jump) * F.col("after"))
    below = (F.col("close") < (1 - jump) * F.col("before")) & (F.col("close") < (1 - jump) * F.col("after"))
    return judged.filter(above | below)
