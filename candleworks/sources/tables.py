"""Readers for the landed tables, always with an explicit schema.

Each reader takes the folder that holds ``<name>.parquet`` so the same code
reads a local copy, a shared file system or an object store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table by name with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw candle copies as received, one row per copy, in arrival order."""
    return read_table(spark, data_dir, "raw_ohlc")


def standby_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candle copies of the standby collector, numbered in the same arrival sequence."""
    return read_table(spark, data_dir, "standby_candles")


def candle_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copies of both collectors; ``collector`` ranks them where arrival numbers are equal."""
    main = raw_ohlc(spark, data_dir).withColumn("collector", F.lit(0))
    return main.unionByName(standby_candles(spark, data_dir).withColumn("collector", F.lit(1)))


def kline_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange responses as landed, one row per landed response."""
    return read_table(spark, data_dir, "kline_pages")


def tracked_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry of polled markets, one row per symbol and exchange."""
    return read_table(spark, data_dir, "tracked_series")


def backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges that someone asked to re-fetch."""
    return read_table(spark, data_dir, "backfill_requests")


def exchange_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded answers of the exchanges to range requests, one row per attempt."""
    return read_table(spark, data_dir, "exchange_replies")
