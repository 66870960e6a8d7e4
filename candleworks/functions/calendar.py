"""Calendar and trading-session attributes of an epoch.

All parts come from the epoch in milliseconds (see ``epochs``), so they are
the UTC values whatever the session time zone.  ``year`` is the calendar
year while ``iso_week`` is the ISO-8601 week, so 2021-01-03 is year 2021,
week 53.  ``weekday`` counts Monday as 0 and Sunday as 6.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candleworks.functions import epochs

# Trading sessions by UTC hour, as half-open [start, end) ranges.
SESSIONS = (("ASIA", 0, 8), ("LONDON", 8, 13), ("NEW_YORK", 13, 22), ("OFF", 22, 24))
# Killzone and overlap flags by UTC hour, half-open ranges; they ignore
# sessions, weekends and daylight saving.
LONDON_KILLZONE = (7, 10)
NY_KILLZONE = (12, 15)
LONDON_NY_OVERLAP = (13, 16)


def _in_hours(hour: Column, bounds: tuple[int, int]) -> Column:
    return (hour >= F.lit(bounds[0])) & (hour < F.lit(bounds[1]))


def session_of(hour: Column) -> Column:
    """Trading session label of a UTC hour."""
    expr = F.lit(None).cast("string")
    for name, start, end in reversed(SESSIONS):
        expr = F.when(_in_hours(hour, (start, end)), F.lit(name)).otherwise(expr)
    return expr


def flag_columns(hour: Column) -> dict[str, Column]:
    """The three killzone and overlap flags of a UTC hour."""
    return {
        "is_london_killzone": _in_hours(hour, LONDON_KILLZONE),
        "is_ny_killzone": _in_hours(hour, NY_KILLZONE),
        "is_london_ny_overlap": _in_hours(hour, LONDON_NY_OVERLAP),
    }


def calendar_columns(ms: Column) -> dict[str, Column]:
    """Date parts of epoch milliseconds, in time-dimension order."""
    day = epochs.utc_date(ms)
    weekday = F.weekday(day)
    return {
        "date": day,
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "hour": epochs.utc_hour(ms),
        "minute": epochs.utc_minute(ms),
        "iso_week": F.weekofyear(day),
        "weekday": weekday,
        "is_weekend": weekday >= F.lit(5),
    }
