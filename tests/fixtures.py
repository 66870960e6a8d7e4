"""Small hand-built inputs shared by the tests.

All prices, times and payloads here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candleworks import schemas

# (exchange, timestamp ms, open, high, low, close, volume): one symbol across
# a year, month, week and four-hour boundary, with a zero close, gaps and a
# second exchange.
GOLDEN_CANDLES = [
    ("binance", 1704067140000, 100.0, 101.0, 99.0, 100.0, 1.0),
    ("binance", 1704067200000, 100.0, 104.0, 98.0, 103.0, 2.0),
    ("binance", 1704067260000, 103.0, 112.0, 102.0, 110.0, 3.0),
    ("binance", 1704081540000, 110.0, 111.0, 0.0, 0.0, 4.0),
    ("binance", 1704081600000, 50.0, 60.0, 50.0, 55.0, 5.0),
    ("binance", 1704672000000, 55.0, 70.0, 54.0, 66.0, 6.0),
    ("binance", 1706745600000, 66.0, 67.0, 33.0, 33.0, 7.0),
    ("kucoin", 1704067200000, 200.0, 210.0, 190.0, 205.0, 8.0),
]


def raw_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Raw candle rows from tuples in ``raw_ohlc`` column order."""
    return spark.createDataFrame(rows, schemas.RAW_OHLC)


def golden_raw(spark: SparkSession, symbol: str = "BTCUSDT") -> DataFrame:
    rows = []
    for i, (ex, ts, o, h, lo, c, v) in enumerate(GOLDEN_CANDLES):
        rows.append((i + 1, ts, o, h, lo, c, v, symbol, "1m", ex, ts + 3_600_000))
    return raw_rows(spark, rows)


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Landed pages from (page_id, exchange, symbol, fetched_at, http_status, body) tuples."""
    full = [(pid, ex, sym, None, fa, st, body, None) for pid, ex, sym, fa, st, body in rows]
    return spark.createDataFrame(full, schemas.KLINE_PAGES)
