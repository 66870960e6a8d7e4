"""Bars, returns and gaps on golden candles, in two session time zones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candleworks.operators import bars, dedupe, monitoring
from tests.fixtures import golden_raw


def D(*a):
    return dt.datetime(*a)


# tf -> [(tf_time, open, high, low, close, volume, pct_change)] for binance.
EXPECTED = {
    "1h": [(D(2023, 12, 31, 23), 100, 101, 99, 100, 1, None), (D(2024, 1, 1, 0), 100, 112, 98, 110, 5, 0.1),
           (D(2024, 1, 1, 3), 110, 111, 0, 0, 4, -1.0), (D(2024, 1, 1, 4), 50, 60, 50, 55, 5, None),
           (D(2024, 1, 8, 0), 55, 70, 54, 66, 6, 0.2), (D(2024, 2, 1, 0), 66, 67, 33, 33, 7, -0.5)],
    "4h": [(D(2023, 12, 31, 20), 100, 101, 99, 100, 1, None), (D(2024, 1, 1, 0), 100, 112, 0, 0, 9, -1.0),
           (D(2024, 1, 1, 4), 50, 60, 50, 55, 5, None), (D(2024, 1, 8, 0), 55, 70, 54, 66, 6, 0.2),
           (D(2024, 2, 1, 0), 66, 67, 33, 33, 7, -0.5)],
    "1d": [(D(2023, 12, 31), 100, 101, 99, 100, 1, None), (D(2024, 1, 1), 100, 112, 0, 55, 14, -0.45),
           (D(2024, 1, 8), 55, 70, 54, 66, 6, 0.2), (D(2024, 2, 1), 66, 67, 33, 33, 7, -0.5)],
    "1w": [(D(2023, 12, 25), 100, 101, 99, 100, 1, None), (D(2024, 1, 1), 100, 112, 0, 55, 14, -0.45),
           (D(2024, 1, 8), 55, 70, 54, 66, 6, 0.2), (D(2024, 1, 29), 66, 67, 33, 33, 7, -0.5)],
    "1mth": [(D(2023, 12, 1), 100, 101, 99, 100, 1, None), (D(2024, 1, 1), 100, 112, 0, 66, 20, -0.34),
             (D(2024, 2, 1), 66, 67, 33, 33, 7, -0.5)],
}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(float(a) - float(b)) < 1e-12


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
@pytest.mark.parametrize("tf", list(EXPECTED))
def test_golden_bars_and_returns(spark, tf, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        clean = dedupe.clean_candles(golden_raw(spark))
        out = bars.with_returns(bars.resample(clean, tf)).orderBy("exchange", "tf_time").collect()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    got = [r for r in out if r.exchange == "binance"]
    assert [r.tf_time for r in got] == [e[0] for e in EXPECTED[tf]]
    for r, e in zip(got, EXPECTED[tf]):
        for v, w in zip((r.open, r.high, r.low, r.close, r.volume, r.pct_change), e[1:]):
            assert _close(v, w), (tf, r, e)
    kucoin = [r for r in out if r.exchange == "kucoin"]
    assert [(r.tf_time, r.close, r.pct_change) for r in kucoin] == [(D(2024, 1, 1), 205.0, None)]


def test_volume_is_conserved_across_timeframes(spark):
    clean = dedupe.clean_candles(golden_raw(spark))
    totals = {}
    for tf in EXPECTED:
        rows = bars.resample(clean, tf).groupBy("exchange").agg(F.sum("volume").alias("v")).collect()
        totals[tf] = {r.exchange: r.v for r in rows}
    assert all(t == totals["1h"] for t in totals.values())


def test_returns_do_not_depend_on_a_time_filter(spark):
    clean = dedupe.clean_candles(golden_raw(spark))
    r = bars.with_returns(bars.resample(clean, "1d"))
    later = r.filter(F.col("tf_time") >= F.lit(D(2024, 1, 8)).cast("timestamp_ntz"))
    first = later.filter(F.col("exchange") == "binance").orderBy("tf_time").first()
    assert _close(first.pct_change, 0.2)


def test_local_day_bars(spark):
    clean = dedupe.clean_candles(golden_raw(spark))
    out = bars.resample_local_days(clean, 480).filter(F.col("exchange") == "binance").orderBy("tf_time").collect()
    # 2023-12-31 23:59 UTC is 2024-01-01 07:59 in UTC+8.
    assert out[0].tf_time == D(2024, 1, 1) and out[0].volume == 15.0


def test_missing_intervals_on_golden_candles(spark):
    clean = dedupe.clean_candles(golden_raw(spark))
    gaps = monitoring.missing_intervals(clean).collect()
    assert sorted((g.exchange, g.missing_count) for g in gaps) == [
        ("binance", 237), ("binance", 9839), ("binance", 34559)]
    for g in gaps:
        assert g.gap_end - g.gap_start == (g.missing_count - 1) * 60_000
