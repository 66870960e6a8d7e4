"""The time dimension: calendar and trading-session attributes per epoch.

Only observed epochs get a row; this is not a dense calendar.  ``epoch`` is
the epoch-ms value, so candles join to it on their normalised timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.functions import calendar, epochs
from candleworks.operators.validation import with_checks
from candleworks.schemas import DIM_BASE_COLUMNS, DIM_COLUMNS


def distinct_epochs(raw: DataFrame) -> DataFrame:
    """Distinct non-NULL stored timestamps over all rows, exactly as stored."""
    return raw.select("timestamp").filter(F.col("timestamp").isNotNull()).distinct()


def normalize_epoch(raw: DataFrame) -> DataFrame:
    """Every distinct stored epoch with its unit, ms value and UTC wall time."""
    e = distinct_epochs(raw).withColumnRenamed("timestamp", "epoch")
    ms = epochs.to_ms(F.col("epoch"))
    return e.select("epoch", epochs.epoch_unit(F.col("epoch")).alias("unit"),
                    ms.alias("ms"), epochs.wall_time(ms).alias("utc_timestamp"))


def calendar_fields(raw: DataFrame) -> DataFrame:
    """Calendar parts of every distinct stored epoch (read as in ``normalize_epoch``)."""
    e = distinct_epochs(raw).withColumnRenamed("timestamp", "epoch")
    cols = calendar.calendar_columns(epochs.to_ms(F.col("epoch")))
    return e.select("epoch", *[c.alias(n) for n, c in cols.items()])


def session_flags(raw: DataFrame) -> DataFrame:
    """Trading session and killzone flags of every distinct stored epoch."""
    e = distinct_epochs(raw).withColumnRenamed("timestamp", "epoch")
    hour = epochs.utc_hour(epochs.to_ms(F.col("epoch")))
    flags = calendar.flag_columns(F.col("hour"))
    return (e.withColumn("hour", hour)
             .select("epoch", "hour", calendar.session_of(F.col("hour")).alias("session"),
                     *[c.alias(n) for n, c in flags.items()]))


def dim_rows(epoch_ms: DataFrame, with_flags: bool = True) -> DataFrame:
    """Dimension rows for a frame holding one ``epoch`` column of epoch-ms values."""
    ms = F.col("epoch")
    cal = calendar.calendar_columns(ms)
    out = epoch_ms.select(
        "epoch", epochs.wall_time(ms).alias("utc_timestamp"),
        *[c.alias(n) for n, c in cal.items()],
    ).withColumn("session", calendar.session_of(F.col("hour")))
    if with_flags:
        for n, c in calendar.flag_columns(F.col("hour")).items():
            out = out.withColumn(n, c)
        return out.select(*DIM_COLUMNS)
    return out.select(*DIM_BASE_COLUMNS)


def valid_epochs(raw: DataFrame) -> DataFrame:
    """Distinct epoch-ms values of valid raw rows, any interval."""
    return (with_checks(raw).filter(F.col("is_valid"))
            .select(F.col("ms").alias("epoch")).distinct())


def load_dim_time(raw: DataFrame) -> DataFrame:
    """The full time dimension over the valid raw rows."""
    return dim_rows(valid_epochs(raw))


def new_epochs(epochs_df: DataFrame, dim: DataFrame) -> DataFrame:
    """Epochs the dimension does not hold yet, so only they are derived and appended."""
    return epochs_df.select("epoch").distinct().join(dim.select("epoch"), "epoch", "left_anti")
