"""Read-only jobs over the landed tables in ``data_dir``.

Each job reads ``raw_ohlc``, ``kline_pages``, ``tracked_series`` or
``backfill_requests`` from ``data_dir`` and returns a lazy DataFrame; nothing
is collected.  Jobs that write tables live in ``candleworks.plans.loads``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candleworks.operators import (analytics, bars, decode, dedupe, ingest, monitoring, neighbours, timedim,
                                   validation, watermarks)
from candleworks.session import checkpoint_root
from candleworks.sources import tables


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.clean_candles(tables.raw_ohlc(spark, data_dir))


# --- validation and deduplication -------------------------------------------

def validate_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw candle row with its epoch-ms value, validity and reasons."""
    return validation.validate_candles(tables.raw_ohlc(spark, data_dir))


def dedupe_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean candles: first valid one-minute copy of each key."""
    return _clean(spark, data_dir)


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys received more than once with differing values, and the copy kept."""
    return dedupe.conflicting_duplicates(tables.raw_ohlc(spark, data_dir))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw rows per exchange, reason and day."""
    return validation.reject_summary(tables.raw_ohlc(spark, data_dir))


def series_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, valid rows, keys and time range of every raw series spelling."""
    return validation.series_inventory(tables.raw_ohlc(spark, data_dir))


# --- time dimension -----------------------------------------------------------

def distinct_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored candle timestamps over all rows."""
    return timedim.distinct_epochs(tables.raw_ohlc(spark, data_dir))


def normalize_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored epoch read as seconds or milliseconds, with its UTC time."""
    return timedim.normalize_epoch(tables.raw_ohlc(spark, data_dir))


def calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of every stored epoch."""
    return timedim.calendar_fields(tables.raw_ohlc(spark, data_dir))


def session_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session label and killzone flags of every stored epoch."""
    return timedim.session_flags(tables.raw_ohlc(spark, data_dir))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time dimension over every valid raw epoch (not stored)."""
    return timedim.load_dim_time(tables.raw_ohlc(spark, data_dir))


# --- bars and returns ---------------------------------------------------------

def _bars(timeframe: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return bars.resample(_clean(spark, data_dir), timeframe)
    job.__name__ = f"ohlc_{timeframe}"
    job.__doc__ = f"Bars of the {timeframe} timeframe per symbol and exchange."
    return job


def _returns(timeframe: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return bars.with_returns(bars.resample(_clean(spark, data_dir), timeframe))
    job.__name__ = f"returns_{timeframe}"
    job.__doc__ = f"Bars of the {timeframe} timeframe with close-to-close returns."
    return job


ohlc_1h = _bars("1h")
ohlc_4h = _bars("4h")
ohlc_1d = _bars("1d")
ohlc_1w = _bars("1w")
ohlc_1mth = _bars("1mth")
returns_1h = _returns("1h")
returns_4h = _returns("4h")
returns_1d = _returns("1d")
returns_1w = _returns("1w")
returns_1mth = _returns("1mth")


def ohlc_local_time(spark: SparkSession, data_dir: str, utc_offset_minutes: int = 480) -> DataFrame:
    """Daily bars and returns on local calendar days (UTC+8 by default)."""
    return bars.with_returns(bars.resample_local_days(_clean(spark, data_dir), utc_offset_minutes))


def all_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of all five timeframes with a ``tf`` column (not stored)."""
    return bars.all_timeframes(_clean(spark, data_dir))


def gold_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of all five timeframes with returns (not stored)."""
    return bars.gold_bars(bars.all_timeframes(_clean(spark, data_dir)))


# --- pages ------------------------------------------------------------------------

def decode_binance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed binance pages decoded into candle rows, one per array element."""
    return decode.decode_binance(tables.kline_pages(spark, data_dir))


def decode_kucoin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed kucoin pages decoded into candle rows, one per data element."""
    return decode.decode_kucoin(tables.kline_pages(spark, data_dir))


def unify_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed page through its exchange's decoder, in one schema."""
    return decode.unify_exchanges(tables.kline_pages(spark, data_dir))


def quarantine_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pages that failed, with the kind of failure."""
    return decode.quarantine_pages(tables.kline_pages(spark, data_dir))


def _decoded_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    # Decoded once and checkpointed: bodies are parsed a single time, and the
    # candle checks downstream read plain columns instead of being pushed into
    # (and multiplied inside) the decoding expressions.
    checkpoint_root(spark)
    return decode.decode_pages(tables.kline_pages(spark, data_dir)).checkpoint(eager=True)


def new_bronze_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles a load of the landed pages would append to bronze (not stored).

    Bronze is taken to hold the clean candles of ``raw_ohlc``.
    """
    decoded = decode.candles(_decoded_pages(spark, data_dir))
    return ingest.new_bronze_rows(decoded, _clean(spark, data_dir))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exchange and symbol: pages, failed pages, received, rejected, duplicate, inserted."""
    pages = tables.kline_pages(spark, data_dir)
    parsed = _decoded_pages(spark, data_dir)
    decoded = decode.candles(parsed)
    appended = ingest.new_bronze_rows(decoded, _clean(spark, data_dir))
    return ingest.load_summary(pages, decoded, decode.failures(parsed), appended)


def pages_vs_bronze_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles present in both landed pages and bronze whose values disagree."""
    decoded = decode.candles(_decoded_pages(spark, data_dir))
    return ingest.pages_vs_bronze_diff(decoded, _clean(spark, data_dir))


# --- resume points and requests ---------------------------------------------------

def series_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest clean candle of every tracked series; NULL when it has none."""
    return watermarks.series_watermarks(tables.tracked_series(spark, data_dir), _clean(spark, data_dir))


def fact_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest clean candle over all series, 0 when there is none."""
    return watermarks.fact_watermark(_clean(spark, data_dir))


def plan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange request parameters for the next page of every active series."""
    return watermarks.plan_requests(tables.tracked_series(spark, data_dir), _clean(spark, data_dir))


def stale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active series lagging the newest arrival in ``raw_ohlc`` by over an hour.

    The newest arrival is one scalar, read first and used as a literal.
    """
    raw = tables.raw_ohlc(spark, data_dir)
    as_of = watermarks.latest_arrival(raw).first()["as_of"]
    return watermarks.stale_series(tables.tracked_series(spark, data_dir), dedupe.clean_candles(raw), as_of)


# --- monitoring ---------------------------------------------------------------------

def missing_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of absent minutes between observed candles of each series."""
    return monitoring.missing_intervals(_clean(spark, data_dir))


def series_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each UTC day's minutes that have a clean candle, per series."""
    return monitoring.series_coverage_daily(_clean(spark, data_dir))


def exchange_minute_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes per symbol and day covered by both exchanges or only one."""
    return monitoring.exchange_minute_overlap(_clean(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late valid candles land after their minute closes, per series and day."""
    return monitoring.late_arrivals(tables.raw_ohlc(spark, data_dir))


# --- enriched candles and analytics -----------------------------------------------

def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.raw_ohlc(spark, data_dir)
    return analytics.enrich(dedupe.clean_candles(raw), timedim.load_dim_time(raw))


def enrich_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean candles joined to their time-dimension rows."""
    return _enriched(spark, data_dir).select(*analytics.ENRICHED_COLUMNS)


def session_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume of each series split across trading sessions."""
    return analytics.session_volume_share(_enriched(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average activity per weekday and UTC hour for each series."""
    return analytics.weekday_hour_profile(_enriched(spark, data_dir))


def top_daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five series with the largest absolute daily return, per day."""
    return analytics.top_daily_movers(returns_1d(spark, data_dir))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the daily returns of every two series."""
    return analytics.return_correlations(returns_1d(spark, data_dir))


def rolling_volatility_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bar rolling mean and volatility of daily returns per series."""
    return analytics.rolling_volatility(returns_1d(spark, data_dir))


def cross_exchange_spread_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly closes of each symbol on binance and kucoin, side by side."""
    return analytics.cross_exchange_spread(ohlc_1h(spark, data_dir))


def align_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last known price of each symbol on both exchanges, minute by minute."""
    return neighbours.align_exchanges(_clean(spark, data_dir))


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1%, 5%, 50%, 95% and 99% quantiles of hourly returns per series."""
    return analytics.return_quantiles(returns_1h(spark, data_dir))
