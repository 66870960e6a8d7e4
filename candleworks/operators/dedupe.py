"""First-arrival deduplication: the rule behind every insert-if-absent load.

A stored candle is never updated; the first copy of a key wins even when a
later copy differs.  Spark has no implicit row order, so the arrival order is
always an explicit column list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.operators.validation import with_checks
from candleworks.schemas import CANDLE_COLUMNS, MEASURE_COLUMNS


def first_arrival(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order`` (ascending).

    ``row_number() == 1`` plans as a group limit on both sides of the
    shuffle, so a key that arrives many times over is reduced to one row per
    map task before anything moves.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return (df.withColumn("_arrival_rank", F.row_number().over(w))
              .filter(F.col("_arrival_rank") == 1)
              .drop("_arrival_rank"))


def valid_minutes(raw: DataFrame) -> DataFrame:
    """The valid one-minute rows, every copy, with their timestamp as epoch milliseconds."""
    return (with_checks(raw)
            .filter(F.col("is_valid") & (F.col("interval") == F.lit("1m")))
            .withColumn("timestamp", F.col("ms")))


def clean_candles(raw: DataFrame) -> DataFrame:
    """The clean candles: one valid one-minute candle per key, first arrival wins.

    Rows are validated before deduplication so an invalid first copy cannot
    hide a valid later one.  The timestamp is replaced by its epoch-ms value
    and symbol and exchange compare exactly as stored.  Output: the nine
    candle columns plus ``ingest_id``; key ``(timestamp, symbol, exchange)``.
    A ``collector`` column, where there is one, ranks copies with equal ids.
    """
    valid = valid_minutes(raw)
    # Per key, the lowest ingest_id wins.  min_by over plain columns keeps the
    # aggregation hash-based with a map-side partial step.
    arrival = F.struct("ingest_id", "collector") if "collector" in raw.columns else F.col("ingest_id")
    agg = [F.min_by(c, arrival).alias(c) for c in MEASURE_COLUMNS]
    kept = (valid.groupBy("timestamp", "symbol", "exchange")
            .agg(*agg, F.min("ingest_id").alias("ingest_id")))
    return kept.select(*CANDLE_COLUMNS[:6], "symbol", F.lit("1m").alias("interval"),
                       "exchange", "ingest_id")


def conflicting_duplicates(raw: DataFrame) -> DataFrame:
    """Candle keys received more than once with differing values.

    Key is ``(ms, symbol, interval, exchange)`` over rows with a timestamp,
    valid or not.  Values compare NULL-to-NULL and NaN-to-NaN as equal (Spark
    groups them that way).  ``kept_ingest_id`` is the copy the first-arrival
    rule keeps: the lowest ``ingest_id`` among the key's valid rows.
    """
    checked = with_checks(raw).filter(F.col("timestamp").isNotNull())
    key = ["ms", "symbol", "interval", "exchange"]
    per_variant = (checked.groupBy(*key, *MEASURE_COLUMNS)
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.min("ingest_id").alias("first_id"),
                        F.min(F.when(F.col("is_valid"), F.col("ingest_id"))).alias("valid_id")))
    per_key = (per_variant.groupBy(*key)
               .agg(F.sum("n").alias("copies"),
                    F.count(F.lit(1)).alias("variants"),
                    F.min("first_id").alias("first_ingest_id"),
                    F.min("valid_id").alias("kept_ingest_id")))
    return (per_key.filter(F.col("variants") >= 2)
            .select(F.col("ms").alias("timestamp"), "symbol", "interval", "exchange",
                    "copies", "variants", "first_ingest_id", "kept_ingest_id"))
