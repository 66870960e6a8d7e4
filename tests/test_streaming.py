"""Streams over landed files: same result as a batch load, across restarts and replays."""

from __future__ import annotations

import uuid

from candleworks.operators import dedupe
from candleworks.plans import loads
from candleworks.schemas import CANDLE_COLUMNS
from candleworks.sources import landing
from candleworks.sources.store import MedallionStore
from candleworks.streaming import streams
from tests.fixtures import raw_rows

T0 = 1704067200000


def _raw(spark):
    rows = []
    for i in range(1, 41):
        ts = T0 + (i % 9) * 60_000
        close = 1.5 if i % 4 else 0.75
        high = 2.0 if i != 5 else 0.1
        rows.append((i, ts, 1.0, high, 0.5, close, float(i), "S", "1m", "binance" if i % 2 else "kucoin",
                     ts + 120_000))
    return raw_rows(spark, rows)


def test_fact_stream_equals_batch_dedupe_across_restart(spark, scratch):
    raw = _raw(spark)
    land = f"{scratch}/landing"
    for i, lo in enumerate(range(0, 40, 10)):
        part = raw.filter((raw.ingest_id > lo) & (raw.ingest_id <= lo + 10))
        part.coalesce(1).write.parquet(f"{land}/b{i}")
        if i in (1, 3):
            store = MedallionStore(spark, f"{scratch}/store", "st_").create()
            streams.run(landing.raw_candle_stream(spark, f"{land}/*/*.parquet", 1),
                        streams.fact_handler(store), f"{scratch}/ckpt", f"facts_{uuid.uuid4().hex[:6]}")
    got = sorted(tuple(r) for r in streams.facts(store).collect())
    want = sorted(tuple(r) for r in dedupe.clean_candles(raw).select(*CANDLE_COLUMNS, "ingest_id").collect())
    assert got == want


def test_replayed_batch_changes_nothing(spark, scratch):
    raw = _raw(spark)
    store = MedallionStore(spark, f"{scratch}/store", "rp_").create()
    handler = streams.fact_handler(store)
    handler(raw, 0)
    handler(raw, 0)
    assert store.table(store.fact_candles).count() == dedupe.clean_candles(raw).count()


def test_streams_on_one_store_keep_their_own_quarantine(spark, scratch):
    raw = _raw(spark)
    raw.coalesce(1).write.parquet(f"{scratch}/landing")
    store = MedallionStore(spark, f"{scratch}/store", f"id_{uuid.uuid4().hex[:6]}_").create()
    for name in ("a", "b"):
        streams.run(landing.raw_candle_stream(spark, f"{scratch}/landing"), streams.reject_handler(store), f"{scratch}/{name}", name)
    rejected = store.table(store.rejected_candles).groupBy("load_id").count().collect()
    assert [r["count"] for r in rejected] == [1, 1]


def test_silence_alerts_follow_late_rows(spark):
    hour = 3_600_000
    series = spark.createDataFrame([(1, "S", "binance", True), (2, "S", "kucoin", True), (3, "S", "kucoin", False)],
                                   "series_id long, symbol string, exchange string, is_active boolean")
    row = lambda i, exchange, at: (i, T0 - 60_000, 1.0, 2.0, 0.5, 1.5, 1.0, "S", "1m", exchange, at)
    store = loads.new_store(spark, "test_silence")
    handler = streams.silence_handler(store, series)
    alerts = lambda: {tuple(r)[0:1] + tuple(r)[3:] for r in streams.current_silences(store).collect()}
    handler(raw_rows(spark, [row(1, "binance", T0), row(2, "binance", T0 + 3 * hour), row(3, "other", T0 + 4 * hour + 1)]), 0)
    assert alerts() == {(1, T0, T0 + hour, T0 + 3 * hour), (1, T0 + 3 * hour, T0 + 4 * hour, None), (2, T0, T0 + hour, None)}
    late = raw_rows(spark, [row(4, "binance", T0 + hour), row(5, "binance", T0 + 2 * hour), row(6, "kucoin", T0 + 4 * hour)])
    for _ in range(2):
        handler(late, 1)
        assert alerts() == {(1, T0 + 3 * hour, T0 + 4 * hour, None), (2, T0, T0 + hour, T0 + 4 * hour)}
