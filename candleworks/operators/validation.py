"""Validation of raw candle rows and the data-quality views built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions import epochs, quality


def with_checks(raw: DataFrame) -> DataFrame:
    """Add ``ms``, ``reasons`` and ``is_valid`` to raw candle rows.

    ``ms`` is the stored timestamp read as epoch milliseconds.  The row is
    valid when no reason applies; the row's own ``fetched_at`` decides
    whether the candle had closed when it was received.
    """
    ms = epochs.to_ms(F.col("timestamp"))
    return (raw.withColumn("ms", ms)
               .withColumn("reasons", quality.reasons(F.col("ms"), F.col("fetched_at")))
               .withColumn("is_valid", quality.is_valid(F.col("ms"), F.col("fetched_at"))))


def validate_candles(raw: DataFrame) -> DataFrame:
    """One row per raw candle row: ``ingest_id, ms, is_valid, reasons``."""
    return with_checks(raw).select("ingest_id", "ms", "is_valid", "reasons")


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that fail at least one check, with their reasons, for quarantine."""
    return with_checks(raw).filter(~F.col("is_valid"))


def reject_summary(raw: DataFrame) -> DataFrame:
    """Rejected raw rows per exchange, reason and UTC day, with their share.

    A row counts once under each of its reasons; ``share`` divides by all raw
    rows of the exchange.  Both sides are aggregated before they meet, so the
    join only sees one row per exchange.
    """
    checked = with_checks(raw)
    per_reason = (checked.filter(~F.col("is_valid"))
                  .select("exchange", F.explode("reasons").alias("reason"),
                          epochs.utc_date(F.col("ms")).alias("date"))
                  .groupBy("exchange", "reason", "date").agg(F.count(F.lit(1)).alias("rows")))
    totals = raw.groupBy("exchange").agg(F.count(F.lit(1)).alias("exchange_rows"))
    return (per_reason.join(totals, "exchange")
            .select("exchange", "reason", "date", "rows",
                    (F.col("rows") / F.col("exchange_rows")).alias("share")))


def series_inventory(raw: DataFrame) -> DataFrame:
    """Profile of every raw (symbol, interval, exchange) spelling.

    Distinct keys are counted in two aggregation steps so a series whose
    minutes arrive many times over is collapsed map-side first.
    """
    checked = with_checks(raw)
    key = ["symbol", "interval", "exchange"]
    per_ms = (checked.groupBy(*key, "ms")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(F.col("is_valid")).alias("n_valid")))
    per_series = per_ms.groupBy(*key).agg(
        F.sum("n").alias("rows"),
        F.sum("n_valid").alias("valid_rows"),
        F.count("ms").alias("keys"),
        F.min(F.when(F.col("n_valid") > 0, F.col("ms"))).alias("first_ms"),
        F.max(F.when(F.col("n_valid") > 0, F.col("ms"))).alias("last_ms"),
    )
    # The total is taken over the per-series aggregate, one row per spelling.
    total = F.sum("rows").over(Window.partitionBy())
    return per_series.select(*key, "rows", "valid_rows", "keys", "first_ms", "last_ms",
                             (F.col("rows") / total).alias("share"))
