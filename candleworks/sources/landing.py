"""Streaming sources over landing folders of Parquet files.

Files are picked up in the order they land; ``max_files_per_trigger`` bounds
how many files one micro-batch takes.  Schemas are explicit, as streaming
file sources require.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candleworks import schemas


def file_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of the ``name`` table as its files land under ``path``."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def raw_candle_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw candle copies as they land."""
    return file_stream(spark, path, "raw_ohlc", max_files_per_trigger)


def page_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed exchange pages as they land."""
    return file_stream(spark, path, "kline_pages", max_files_per_trigger)


def range_stream(spark: SparkSession, path: str, max_files: int = 1) -> DataFrame:
    """Time ranges to ask of the exchanges, as planned ranges land as Parquet files."""
    schema = "exchange string, symbol string, range_start bigint, range_end bigint"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(path)
