"""Candle checks, first-arrival deduplication and conflicting copies."""

from __future__ import annotations

from candleworks.operators import dedupe, validation
from tests.fixtures import raw_rows

T0 = 1704067200000
INF = float("inf")
NAN = float("nan")


def _reasons(spark, rows):
    out = validation.validate_candles(raw_rows(spark, rows)).collect()
    return {r.ingest_id: list(r.reasons) for r in out}


def test_each_reason_in_order(spark):
    rows = [
        (1, T0, 100.0, 104.0, 98.0, 103.0, 2.0, "B", "1m", "binance", T0 + 60_000),
        (2, T0, None, 104.0, 98.0, 103.0, 2.0, "B", "1m", "binance", T0 + 60_000),
        (3, T0, 100.0, 104.0, 98.0, NAN, 2.0, "B", "1m", "binance", T0 + 60_000),
        (4, T0, 100.0, INF, 98.0, 103.0, 2.0, "B", "1m", "binance", T0 + 60_000),
        (5, T0, 100.0, 104.0, 98.0, 103.0, -2.0, "B", "1m", "binance", T0 + 60_000),
        (6, T0, 100.0, 101.0, 98.0, 103.0, 2.0, "B", "1m", "binance", T0 + 60_000),
        (7, T0 + 500, 100.0, 104.0, 98.0, 103.0, 2.0, "B", "1m", "binance", T0 + 120_000),
        (8, T0, 100.0, 104.0, 98.0, 103.0, 2.0, "B", "1m", "binance", T0 + 30_000),
        (9, T0, 100.0, 104.0, 98.0, 103.0, 2.0, "B", "3m", "binance", T0 + 60_000),
        (10, None, 100.0, 104.0, 98.0, 103.0, 2.0, "B", "1m", "binance", T0),
        (11, T0 // 1000, 0.0, 0.0, 0.0, 0.0, 0.0, "B", "1m", "binance", T0 + 60_000),
        (12, T0, 100.0, 98.0, 104.0, 103.0, -1.0, "B", "5m", "binance", T0),
        (13, T0, 100.0, 104.0, 98.0, 103.0, -INF, "B", "1m", "binance", T0 + 60_000),
    ]
    got = _reasons(spark, rows)
    assert got[1] == []
    assert got[2] == ["missing_field"]
    assert got[3] == ["non_finite"]
    assert got[4] == ["non_finite"]
    assert got[5] == ["negative"]
    assert got[6] == ["bad_range"]
    assert got[7] == ["misaligned"]
    assert got[8] == ["incomplete"]
    assert got[9] == ["bad_interval"]
    assert got[10] == ["missing_field"]
    assert got[11] == []
    assert got[12] == ["negative", "bad_range", "incomplete"]
    assert got[13] == ["non_finite"]


def test_first_valid_arrival_wins(spark):
    rows = [
        # an invalid first copy must not hide the valid second one
        (1, T0, 100.0, 101.0, 102.0, 100.0, 1.0, "B", "1m", "binance", T0 + 60_000),
        (2, T0, 100.0, 104.0, 98.0, 103.0, 2.0, "B", "1m", "binance", T0 + 60_000),
        (3, T0, 100.0, 104.0, 98.0, 99.0, 5.0, "B", "1m", "binance", T0 + 90_000),
        # the same minute stored in seconds is the same key
        (4, T0 // 1000, 1.0, 1.0, 1.0, 1.0, 1.0, "B", "1m", "binance", T0 + 90_000),
        # other spellings are other series; 5m rows never become clean candles
        (5, T0, 1.0, 1.0, 1.0, 1.0, 1.0, "B", "1m", "Binance", T0 + 90_000),
        (6, T0, 1.0, 1.0, 1.0, 1.0, 1.0, "B", "5m", "binance", T0 + 400_000),
    ]
    clean = {(r.exchange, r.timestamp): r for r in dedupe.clean_candles(raw_rows(spark, rows)).collect()}
    assert set(clean) == {("binance", T0), ("Binance", T0)}
    kept = clean[("binance", T0)]
    assert (kept.ingest_id, kept.close, kept.volume, kept.interval) == (2, 103.0, 2.0, "1m")


def test_batches_in_arrival_order_equal_one_load(spark):
    rows = [(i, T0 + (i % 7) * 60_000, 1.0 + i, 2.0 + i, 0.5, 1.5, float(i), "S", "1m",
             "binance" if i % 3 else "kucoin", T0 + 10 * 60_000) for i in range(1, 60)]
    whole = {tuple(r) for r in dedupe.clean_candles(raw_rows(spark, rows)).collect()}
    stored: dict = {}
    for lo in range(0, 60, 13):
        batch = [r for r in rows if lo < r[0] <= lo + 13]
        for r in dedupe.clean_candles(raw_rows(spark, batch)).collect():
            stored.setdefault((r.timestamp, r.symbol, r.exchange), tuple(r))
    assert set(stored.values()) == whole


def test_conflicting_duplicates(spark):
    rows = [
        (1, T0, 1.0, 2.0, 0.5, NAN, 1.0, "S", "1m", "binance", T0 + 60_000),
        (2, T0, 1.0, 2.0, 0.5, NAN, 1.0, "S", "1m", "binance", T0 + 60_000),
        (3, T0, 1.0, 2.0, 0.5, 1.5, 1.0, "S", "1m", "binance", T0 + 60_000),
        (4, T0 + 60_000, 1.0, 2.0, 0.5, 1.5, None, "S", "1m", "binance", T0 + 200_000),
        (5, T0 + 60_000, 1.0, 2.0, 0.5, 1.5, None, "S", "1m", "binance", T0 + 200_000),
    ]
    out = dedupe.conflicting_duplicates(raw_rows(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.timestamp, r.copies, r.variants, r.first_ingest_id, r.kept_ingest_id) == (T0, 3, 2, 1, 3)
