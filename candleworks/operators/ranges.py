"""Joining time ranges to the minutes inside them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.functions import epochs
from candleworks.schemas import SERIES_KEY


def _per_day(windows: DataFrame) -> DataFrame:
    """Each window once per UTC day it covers, so a join by day splits long series."""
    first, last = (F.floor(c / F.lit(epochs.DAY_MS)) for c in (F.col("range_start"), F.col("range_end") - F.lit(1)))
    return windows.filter(F.col("range_start") < F.col("range_end")).withColumn("_day", F.explode(F.sequence(first, last)))


def minutes_inside(windows: DataFrame, minutes: DataFrame) -> DataFrame:
    """Pairs of a window and a minute of its series that lies inside; ``minutes`` has the series key and ``timestamp``."""
    days = minutes.select(*SERIES_KEY, "timestamp", F.floor(F.col("timestamp") / F.lit(epochs.DAY_MS)).alias("_day"))
    return (_per_day(windows).join(days, [*SERIES_KEY, "_day"])
            .filter((F.col("timestamp") >= F.col("range_start")) & (F.col("timestamp") < F.col("range_end"))).drop("_day"))
