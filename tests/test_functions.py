"""Epoch reading, calendar parts, sessions and buckets, independent of the session zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candleworks.operators import timedim
from tests.fixtures import raw_rows

# epoch as stored -> (utc wall time, year, iso_week, weekday)
CALENDAR_EDGES = {
    1704067200000: (dt.datetime(2024, 1, 1, 0, 0), 2024, 1, 0),
    1704067200: (dt.datetime(2024, 1, 1, 0, 0), 2024, 1, 0),
    1609657200000: (dt.datetime(2021, 1, 3, 7, 0), 2021, 53, 6),
    1735563600000: (dt.datetime(2024, 12, 30, 13, 0), 2024, 1, 0),
    1709244000000: (dt.datetime(2024, 2, 29, 22, 0), 2024, 9, 3),
    1710037800000: (dt.datetime(2024, 3, 10, 2, 30), 2024, 10, 6),
    10000000000: (dt.datetime(2286, 11, 20, 17, 46, 40), 2286, 46, 5),
    10000000001: (dt.datetime(1970, 4, 26, 17, 46, 40, 1000), 1970, 17, 6),
}

# UTC hour -> (session, london killzone, ny killzone, overlap)
SESSION_TABLE = {
    0: ("ASIA", False, False, False), 6: ("ASIA", False, False, False),
    7: ("ASIA", True, False, False), 8: ("LONDON", True, False, False),
    9: ("LONDON", True, False, False), 10: ("LONDON", False, False, False),
    12: ("LONDON", False, True, False), 13: ("NEW_YORK", False, True, True),
    14: ("NEW_YORK", False, True, True), 15: ("NEW_YORK", False, False, True),
    16: ("NEW_YORK", False, False, False), 21: ("NEW_YORK", False, False, False),
    22: ("OFF", False, False, False), 23: ("OFF", False, False, False),
}


def _epochs_raw(spark, epochs):
    rows = [(i, e, 1.0, 1.0, 1.0, 1.0, 1.0, "X", "1m", "binance", 0) for i, e in enumerate(epochs)]
    return raw_rows(spark, rows)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_calendar_edges_ignore_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        raw = _epochs_raw(spark, list(CALENDAR_EDGES))
        norm = {r.epoch: r for r in timedim.normalize_epoch(raw).collect()}
        cal = {r.epoch: r for r in timedim.calendar_fields(raw).collect()}
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    for epoch, (wall, year, week, weekday) in CALENDAR_EDGES.items():
        assert norm[epoch].utc_timestamp == wall
        assert norm[epoch].unit == ("ms" if epoch > 10_000_000_000 else "s")
        assert (cal[epoch].year, cal[epoch].iso_week, cal[epoch].weekday) == (year, week, weekday)
        assert cal[epoch].is_weekend == (weekday >= 5)
        assert cal[epoch].date == wall.date()
        assert (cal[epoch].hour, cal[epoch].minute) == (wall.hour, wall.minute)


def test_session_flags_by_hour(spark):
    base = 1704067200000
    raw = _epochs_raw(spark, [base + h * 3_600_000 for h in SESSION_TABLE])
    got = {r.hour: (r.session, r.is_london_killzone, r.is_ny_killzone, r.is_london_ny_overlap)
           for r in timedim.session_flags(raw).collect()}
    assert got == SESSION_TABLE


def test_dimension_holds_only_valid_observed_epochs(spark):
    rows = [
        (1, 1704067200000, 1.0, 2.0, 0.5, 1.5, 1.0, "X", "1m", "binance", 1704067300000),
        (2, 1704067200, 1.0, 2.0, 0.5, 1.5, 1.0, "X", "1m", "kucoin", 1704067300000),
        (3, 1704067500000, 1.0, 2.0, 0.5, 1.5, 1.0, "X", "5m", "binance", 1704067900000),
        (4, 1704067260000, None, 2.0, 0.5, 1.5, 1.0, "X", "1m", "binance", 1704067400000),
    ]
    dim = timedim.load_dim_time(raw_rows(spark, rows))
    assert sorted(r.epoch for r in dim.collect()) == [1704067200000, 1704067500000]
    assert dim.filter(F.col("epoch") == 1704067200000).first().session == "ASIA"
