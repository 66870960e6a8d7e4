"""Repairs and incremental runs over a store, on candles made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F
from candleworks.operators.dedupe import clean_candles
from candleworks.plans import loads
from candleworks.sources.store import MedallionStore
from tests.fixtures import raw_rows

START = 1_704_067_200_000
HOUR = 3_600_000


def _row(ingest_id, minute, close, fetched, symbol="AAAUSDT"):
    return (ingest_id, START + minute * 60_000, 1.0, 9.0, 0.5, close, 1.0, symbol, "1m", "binance", START + fetched * HOUR)


def _bars(store):
    return sorted(map(tuple, loads.stored_bars(store).collect()))


def test_touched_refresh_equals_rebuild_when_fetch_and_arrival_order_disagree(spark, scratch):
    # The second copy of minute 5 has the lower arrival number but was fetched later.
    raw = raw_rows(spark, [_row(7, 5, 3.0, 100), _row(2, 5, 7.0, 900), _row(3, 6000, 2.0, 900), _row(4, 8, 4.0, 100, "BBBUSDT")])
    before = raw.filter(F.col("fetched_at") < START + 500 * HOUR)
    store = MedallionStore(spark, f"{scratch}/a", "touched_").create()
    loads.promote_fact(store, before)
    loads.refresh_rollups(store)
    loads.refresh_touched(store, raw.filter(F.col("fetched_at") >= START + 500 * HOUR), candles=clean_candles(raw))
    full = MedallionStore(spark, f"{scratch}/b", "rebuilt_").create()
    loads.promote_fact(full, raw)
    loads.refresh_rollups(full)
    assert _bars(store) == _bars(full)


def test_repair_reports_what_was_missing_and_then_nothing(spark, scratch):
    store = MedallionStore(spark, scratch, "repair_").create()
    raw = raw_rows(spark, [_row(1, 0, 2.0, 100), _row(2, 1, 3.0, 100), _row(3, 70, 4.0, 100)])
    loads.promote_fact(store, raw.filter("ingest_id = 1"))
    loads.refresh_rollups(store)
    found = {r["layer"]: (r["added"], r["changed"]) for r in loads.repair_layers(store, raw).collect()}
    assert found == {"fact": (2, 0), "1h": (1, 1), "4h": (0, 1), "1d": (0, 1), "1w": (0, 1), "1mth": (0, 1)}
    assert loads.repair_layers(store, raw).count() == 0


def test_promotion_takes_up_late_candles_by_arrival(spark, scratch):
    store = MedallionStore(spark, scratch, "arrivals_").create()
    raw = raw_rows(spark, [_row(5, 50, 2.0, 100), _row(6, 1, 3.0, 200), _row(1, 50, 8.0, 200)])
    assert loads.promote_arrivals(store, raw, START + 150 * HOUR).count() == 1
    assert [r["ingest_id"] for r in loads.promote_arrivals(store, raw).collect()] == [6]
    assert loads.promote_arrivals(store, raw).count() == 0


def test_replacing_bars_drops_months_that_are_gone(spark, scratch):
    store = MedallionStore(spark, scratch, "replace_").create()
    bars = loads._bars_for_store(clean_candles(raw_rows(spark, [_row(1, 0, 2.0, 2000), _row(2, 60_000, 2.0, 2000)])), "1h")
    store.replace(store.bars("1h"), bars)
    assert store.table(store.bars("1h")).count() == 2
    store.replace(store.bars("1h"), bars.filter("tf_time > '2024-01-15'"))
    assert store.table(store.bars("1h")).count() == 1
