"""Volume quantiles of any period from small daily summaries.

A summary keeps every ``step``-th volume of a day in ascending order, each standing for
the volumes since the one before it.  Up to 200 candles are kept one by one.  The step is
at most 1/200 of the day's candles (rounded up), so a quantile read from any number of
merged days lies within a hundredth of the period's candles of its exact rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions import epochs
from candleworks.schemas import SERIES_KEY

POINTS = 200
PERCENTS = (5, 50, 95)


def daily_summaries(clean: DataFrame) -> DataFrame:
    """One summary per series and UTC day: ``n``, ``step`` and at most 200 volumes."""
    volumes = F.sort_array(F.collect_list("volume"))  # a series has at most 1,440 minutes a day
    days = clean.groupBy(*SERIES_KEY, epochs.utc_date(F.col("timestamp")).alias("candle_date")).agg(
        F.count(F.lit(1)).alias("n"), volumes.alias("volumes"))
    step = F.ceil(F.col("n") / F.lit(POINTS)).cast("int")
    kept = F.transform(F.sequence(F.lit(1), F.ceil(F.col("n") / F.col("step")).cast("int")),
                       lambda k: F.get("volumes", F.least(k * F.col("step"), F.col("n").cast("int")) - 1))
    return days.withColumn("step", step).select(*SERIES_KEY, "candle_date", "n", "step", kept.alias("points"))


def volume_quantiles(summaries: DataFrame, timeframe: str) -> DataFrame:
    """The 5%, 50% and 95% one-minute volumes of each series and period, from daily summaries."""
    start = epochs.bucket_start(F.unix_date("candle_date").cast("long") * F.lit(epochs.DAY_MS), timeframe)
    period = [*SERIES_KEY, "tf_time"]
    days = summaries.withColumn("tf_time", epochs.wall_time(start))
    counts = days.groupBy(*period).agg(F.sum("n").alias("n"))
    points = days.select(*period, F.col("n").alias("day_n"), "step", F.posexplode("points").alias("at", "volume"))
    stands_for = F.least(F.col("step").cast("long"), F.col("day_n") - F.col("at") * F.col("step"))
    weights = points.groupBy(*period, "volume").agg(F.sum(stands_for).alias("weight"))
    ranked = weights.withColumn("rank", F.sum("weight").over(Window.partitionBy(*period).orderBy("volume"))).join(counts, period)
    quantile = lambda p: F.min(F.when(F.col("rank") * 100 >= F.col("n") * p, F.col("volume"))).alias(f"q{p:02d}")
    return ranked.groupBy(*period, "n").agg(*map(quantile, PERCENTS)).select(F.lit(timeframe).alias("tf"), *period, "n", *[f"q{p:02d}" for p in PERCENTS])
