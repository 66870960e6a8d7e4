"""Loads through the medallion store: idempotence, partial refresh and dimension changes."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from candleworks.operators import decode
from candleworks.plans import loads
from candleworks.schemas import BAR_COLUMNS, CANDLE_COLUMNS
from candleworks.sources.store import MedallionStore
from tests.fixtures import golden_raw, pages, raw_rows

T0 = 1704067200000


def _store(spark, scratch, dim_flags=True):
    return MedallionStore(spark, scratch, f"t{uuid.uuid4().hex[:8]}_").create(dim_flags=dim_flags)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_promote_twice_appends_nothing(spark, scratch):
    store = _store(spark, scratch)
    raw = golden_raw(spark)
    first = loads.promote_fact(store, raw).count()
    second = loads.promote_fact(store, raw).count()
    assert (first, second) == (8, 0)
    assert store.table(store.fact_candles).count() == 8


def test_page_load_is_idempotent_and_summarised(spark, scratch):
    store = _store(spark, scratch)
    body = '[[1704067200000,"100","104","98","103","2"],[1704067260000,"1","1","2","1","1"]]'
    p = pages(spark, [(1, "binance", "B", T0 + 600_000, 200, body), (2, "binance", "B", T0, 503, None)])
    appended = loads.ingest_pages(store, p, "first").count()
    again = loads.ingest_pages(store, p, "second").count()
    assert (appended, again) == (1, 0)
    summary = store.table(store.load_summary).filter(F.col("load_id") == "second").first()
    assert (summary.pages, summary.failed_pages, summary.received, summary.rejected,
            summary.duplicate, summary.inserted) == (2, 1, 2, 1, 1, 0)
    assert store.table(store.quarantine_pages).filter(F.col("load_id") == "first").count() == 1
    rejected = store.table(store.rejected_candles).filter(F.col("load_id") == "first").first()
    assert list(rejected.reasons) == ["bad_range"]


def test_page_landed_twice_counts_once(spark, scratch):
    store = _store(spark, scratch)
    # Made up for the test.
    body = '[[1704067200000,"100","104","98","103","2"],[1704067260000,"1","1","2","1","1"]]'
    page = (1, "binance", "B", T0 + 600_000, 200, body)
    p = pages(spark, [page, page, (2, *page[1:])])
    assert loads.ingest_pages(store, p, "twice").count() == 1
    summary = store.table(store.load_summary).first()
    assert (summary.pages, summary.received, summary.rejected, summary.duplicate, summary.inserted) == (2, 4, 2, 1, 1)
    parsed = decode.decode_pages(p)
    assert sorted(decode.candles(parsed, p).collect()) == sorted(decode.candles(parsed).collect())


def test_partial_refresh_equals_full_rebuild(spark, scratch):
    raw = golden_raw(spark)
    early, late = raw.filter(F.col("ingest_id") <= 4), raw.filter(F.col("ingest_id") > 4)
    store = _store(spark, scratch + "/partial")
    loads.promote_fact(store, early)
    loads.refresh_rollups(store)
    appended = loads.promote_fact(store, late)
    touched = loads.refresh_touched(store, appended)
    # The 2024-02-01 candle lies in the week from Monday 2024-01-29, which is
    # stored with January, so the weekly refresh rewrites January only.
    assert [m.isoformat() for m in touched["1w"]] == ["2024-01-01"]
    assert [m.isoformat() for m in touched["1mth"]] == ["2024-01-01", "2024-02-01"]
    full = _store(spark, scratch + "/full")
    loads.promote_fact(full, raw)
    loads.refresh_rollups(full)
    cols = ["tf", *BAR_COLUMNS]
    assert _rows(loads.stored_bars(store), cols) == _rows(loads.stored_bars(full), cols)
    # A retry after a crash rewrites the same partitions with the same bars.
    loads.refresh_touched(store, appended)
    assert _rows(loads.stored_bars(store), cols) == _rows(loads.stored_bars(full), cols)


def test_refresh_moves_bars_not_candles(spark, scratch, monkeypatch):
    store = _store(spark, scratch)
    minutes = [(i, T0 + i * 60_000, 1.0, 2.0, 0.5, 1.5, 1.0, "AUSDT", "1m", "binance", T0 + 10**9) for i in range(600)]
    appended = loads.promote_fact(store, raw_rows(spark, minutes))
    plans, merge = [], loads._merge_bars
    monkeypatch.setattr(loads, "_merge_bars", lambda s, tf, rebuilt, fresh, months: (
        plans.append(fresh._jdf.queryExecution().optimizedPlan().toString()), merge(s, tf, rebuilt, fresh, months)))
    loads.refresh_touched(store, appended, ("1h", "1d"))
    # The join that picks the touched bars stands above the sums, so candles never enter it.
    assert [p.index("Join LeftSemi") < p.index("Aggregate") for p in plans] == [True, True]
    assert [(r.tf, r.volume) for r in loads.stored_bars(store).orderBy("tf", "tf_time").collect()] == [("1d", 600.0)] + [("1h", 60.0)] * 10


def test_gold_views_follow_stored_bars(spark, scratch):
    store = _store(spark, scratch)
    loads.promote_fact(store, golden_raw(spark))
    loads.refresh_rollups(store)
    gold = loads.publish_gold(store)
    row = gold.filter((F.col("tf") == "1d") & (F.col("exchange") == "binance")).orderBy("tf_time").collect()
    assert [r.pct_change for r in row][:2] == [None, -0.45]
    assert gold.columns == ["tf", *BAR_COLUMNS, "pct_change"]


def test_dimension_evolution_and_rebuild(spark, scratch):
    store = _store(spark, scratch, dim_flags=False)
    raw = golden_raw(spark)
    loads.load_dim_time(store, raw.filter(F.col("ingest_id") <= 2))
    assert store.add_dim_flags() == ["is_london_killzone", "is_ny_killzone", "is_london_ny_overlap"]
    assert store.add_dim_flags() == []
    loads.load_dim_time(store, raw)
    dim = {r.epoch: r for r in store.table(store.dim_time).collect()}
    assert len(dim) == 7
    assert all(not dim[e].is_london_killzone for e in dim)
    # 2024-01-01 13:00 would be in the overlap; none of the candles is, so
    # check the flags are recomputed from the hour after a rebuild.
    rebuilt = {r.epoch: r for r in loads.rebuild_dim_time(store).collect()}
    assert set(rebuilt) == set(dim)
    assert all(r.is_london_ny_overlap == (13 <= r.hour < 16) for r in rebuilt.values())
    assert all(r.is_london_killzone is not None for r in rebuilt.values())


def test_seeded_bronze_wins_over_pages(spark, scratch):
    store = _store(spark, scratch)
    loads.seed_bronze(store, golden_raw(spark))
    body = '[[1704067200000,"1","2","0.5","1.5","9"]]'
    p = pages(spark, [(1, "binance", "BTCUSDT", T0 + 600_000, 200, body)])
    assert loads.ingest_pages(store, p).count() == 0
    kept = store.table(store.raw_ohlc).filter((F.col("timestamp") == T0) & (F.col("exchange") == "binance"))
    assert _rows(kept, ["close"]) == [(103.0,)]
    assert set(store.table(store.raw_ohlc).columns) >= set(CANDLE_COLUMNS)


def test_medallion_inventory_scans_every_table(spark, scratch):
    store = _store(spark, scratch)
    store.create()
    loads.promote_fact(store, golden_raw(spark))
    loads.refresh_rollups(store)
    store.publish_gold_views()
    inv = {(r.layer, r.table): r.rows for r in loads.medallion_inventory(store).collect()}
    assert inv[("silver", "fact_candles")] == 8
    assert inv[("gold", "v_ohlc_1d")] == inv[("silver", "mv_ohlc_1d")] == 5
    assert len(inv) == 16
