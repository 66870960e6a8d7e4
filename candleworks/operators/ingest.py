"""Loading decoded candles into bronze: validate, deduplicate, append new keys.

Bronze is insert-only.  A decoded candle is appended when it passes every
check (with its own page's fetch time) and its key
``(timestamp, symbol, interval, exchange)`` is not stored yet; among new
copies the first arrival by ``(fetched_at, page_id, pos)`` wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.functions import epochs, quality
from candleworks.operators.dedupe import first_arrival
from candleworks.schemas import CANDLE_COLUMNS

BRONZE_KEY = ["timestamp", "symbol", "interval", "exchange"]
PAGE_ORDER = ["fetched_at", "page_id", "pos"]
# Columns of a bronze row loaded from pages.
BRONZE_COLUMNS = CANDLE_COLUMNS + ["page_id", "pos", "fetched_at"]


def check_decoded(decoded: DataFrame) -> DataFrame:
    """Decoded candles with ``reasons`` and ``is_valid``; timestamps are already ms."""
    ms = epochs.to_ms(F.col("timestamp"))
    return (decoded.withColumn("reasons", quality.reasons(ms, F.col("fetched_at")))
                   .withColumn("is_valid", quality.is_valid(ms, F.col("fetched_at"))))


def valid_minutes(decoded: DataFrame) -> DataFrame:
    """The minutes for which decoded pages hold a valid candle: page, series and timestamp."""
    return check_decoded(decoded).filter(F.col("is_valid")).select("page_id", "symbol", "exchange", "timestamp")


def rejected_candles(decoded: DataFrame) -> DataFrame:
    """Decoded candles that fail a check, with their reasons, for quarantine."""
    return check_decoded(decoded).filter(~F.col("is_valid"))


def valid_candles(decoded: DataFrame) -> DataFrame:
    """Valid decoded candles, every copy."""
    return check_decoded(decoded).filter(F.col("is_valid")).select(*BRONZE_COLUMNS)


def first_valid_by_key(decoded: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Valid decoded candles, one per key by first arrival."""
    return first_arrival(valid_candles(decoded), key or BRONZE_KEY, PAGE_ORDER)


def new_bronze_rows(decoded: DataFrame, bronze: DataFrame) -> DataFrame:
    """Rows to append: valid, key absent from ``bronze``, first arrival per key."""
    fresh = valid_candles(decoded).join(bronze.select(*BRONZE_KEY), BRONZE_KEY, "left_anti")
    return first_arrival(fresh, BRONZE_KEY, PAGE_ORDER).select(*BRONZE_COLUMNS)


def load_summary(pages: DataFrame, decoded: DataFrame, quarantined: DataFrame,
                 appended: DataFrame) -> DataFrame:
    """What one load received, rejected, found duplicate and inserted, per series.

    Every input is aggregated to one row per (exchange, symbol) before the
    joins, so the joins see only small per-series tables.
    Law: ``received = rejected + duplicate + inserted``.
    """
    key = ["exchange", "symbol"]
    page_counts = pages.groupBy(*key).agg(F.count_distinct("page_id").alias("pages"))
    failed = quarantined.groupBy(*key).agg(F.count_distinct("page_id").alias("failed_pages"))
    checked = check_decoded(decoded)
    received = checked.groupBy(*key).agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(~F.col("is_valid")).alias("rejected"))
    inserted = appended.groupBy(*key).agg(F.count(F.lit(1)).alias("inserted"))
    out = (page_counts.join(failed, key, "left").join(received, key, "left")
           .join(inserted, key, "left"))
    zero = F.lit(0).cast("long")
    out = out.select(*key, "pages",
                     F.coalesce("failed_pages", zero).alias("failed_pages"),
                     F.coalesce("received", zero).alias("received"),
                     F.coalesce("rejected", zero).alias("rejected"),
                     F.coalesce("inserted", zero).alias("inserted"))
    return out.select(*key, "pages", "failed_pages", "received", "rejected",
                      (F.col("received") - F.col("rejected") - F.col("inserted")).alias("duplicate"),
                      "inserted")


def pages_vs_bronze_diff(decoded: DataFrame, clean: DataFrame) -> DataFrame:
    """Candles present in both pages and bronze whose values disagree.

    The page side keeps the first valid arrival per (timestamp, symbol,
    exchange); ``fields`` names the differing measures in column order.
    """
    key = ["timestamp", "symbol", "exchange"]
    page = first_valid_by_key(decoded, key)
    p = page.select(*key, *[F.col(c).alias(f"p_{c}") for c in ("open", "high", "low", "close", "volume")])
    b = clean.select(*key, *[F.col(c).alias(f"b_{c}") for c in ("open", "high", "low", "close", "volume")])
    joined = b.join(p, key, "inner")
    fields = F.array_compact(F.array(*[
        F.when(~F.col(f"b_{c}").eqNullSafe(F.col(f"p_{c}")), F.lit(c))
        for c in ("open", "high", "low", "close", "volume")]))
    return (joined.withColumn("fields", fields).filter(F.size("fields") > 0)
            .select(*key, F.col("b_close").alias("bronze_close"), F.col("p_close").alias("page_close"),
                    F.col("b_volume").alias("bronze_volume"), F.col("p_volume").alias("page_volume"),
                    "fields"))
