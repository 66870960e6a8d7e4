"""Epoch handling and time buckets as integer arithmetic on epoch milliseconds.

Spark's ``date_trunc`` and ``window`` follow the session time zone, even for
``TIMESTAMP_NTZ`` input, so every bucket here is computed on the epoch value
itself and converted to a wall time last.  The results therefore never depend
on ``spark.sql.session.timeZone`` or on daylight saving.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored epochs strictly above this value are milliseconds, others seconds.
MS_THRESHOLD = 10_000_000_000

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
WEEK_MS = 604_800_000
# 1970-01-01 was a Thursday; shifting by four days puts week starts on Monday.
MONDAY_SHIFT_MS = 345_600_000

# Bar timeframes, in publication order.
TIMEFRAMES = ("1h", "4h", "1d", "1w", "1mth")

# Length of each candle interval label, in milliseconds.
INTERVAL_MS = {"1m": 60_000, "5m": 300_000}

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_ms(epoch: Column | str) -> Column:
    """Read a stored epoch as milliseconds: large values are ms, others seconds."""
    e = _col(epoch)
    return F.when(e > F.lit(MS_THRESHOLD), e).otherwise(F.try_multiply(e, F.lit(1000)))


def epoch_unit(epoch: Column | str) -> Column:
    """'ms' or 's', the unit :func:`to_ms` reads a stored epoch in."""
    e = _col(epoch)
    return F.when(e.isNull(), F.lit(None)).when(e > F.lit(MS_THRESHOLD), F.lit("ms")).otherwise(F.lit("s"))


def wall_time(ms: Column | str) -> Column:
    """Epoch milliseconds as a UTC wall time (``TIMESTAMP_NTZ``), ms precision."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.expr(_EPOCH_NTZ))


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds."""
    m = _col(ms)
    return F.date_from_unix_date(((m - F.pmod(m, F.lit(DAY_MS))) / F.lit(DAY_MS)).try_cast("int"))


def utc_hour(ms: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    return (F.pmod(_col(ms), F.lit(DAY_MS)) / F.lit(HOUR_MS)).cast("int")


def utc_minute(ms: Column | str) -> Column:
    """Minute of the UTC hour, 0 to 59."""
    return (F.pmod(_col(ms), F.lit(HOUR_MS)) / F.lit(MINUTE_MS)).cast("int")


def bucket_start(ms: Column | str, timeframe: str) -> Column:
    """Start of the half-open UTC bucket holding ``ms``, in epoch ms.

    Hours, four-hour blocks from midnight and days are fixed-length steps;
    weeks start on Monday 00:00; months start on the first calendar day.
    """
    m = _col(ms)
    if timeframe == "1h":
        return m - F.pmod(m, F.lit(HOUR_MS))
    if timeframe == "4h":
        return m - F.pmod(m, F.lit(4 * HOUR_MS))
    if timeframe == "1d":
        return m - F.pmod(m, F.lit(DAY_MS))
    if timeframe == "1w":
        return m - F.pmod(m - F.lit(MONDAY_SHIFT_MS), F.lit(WEEK_MS))
    if timeframe == "1mth":
        return month_start_ms(m)
    raise ValueError(f"unknown timeframe {timeframe!r}; expected one of {TIMEFRAMES}")


def month_start_ms(ms: Column | str) -> Column:
    """00:00 UTC on the first day of the UTC month holding ``ms``, in epoch ms."""
    first_day = F.trunc(utc_date(ms), "month")
    return F.unix_date(first_day).cast("long") * F.lit(DAY_MS)


def local_day_start(ms: Column | str, utc_offset_minutes: int) -> Column:
    """Local midnight on or before ``ms`` for a fixed UTC offset, in epoch ms."""
    shift = utc_offset_minutes * MINUTE_MS
    s = _col(ms) + F.lit(shift)
    return s - F.pmod(s, F.lit(DAY_MS)) - F.lit(shift)


def interval_ms(interval: Column | str) -> Column:
    """Length of a candle interval label in ms; NULL for an unknown label."""
    label = _col(interval)
    expr = F.lit(None).cast("long")
    for name, length in INTERVAL_MS.items():
        expr = F.when(label == F.lit(name), F.lit(length)).otherwise(expr)
    return expr
