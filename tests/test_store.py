"""The store in a later session, and handlers that repeat an interrupted batch."""

from __future__ import annotations

from pyspark.sql import functions as F

from candleworks.plans import loads
from candleworks.sources.store import MedallionStore
from candleworks.streaming import streams

RAW = ("ingest_id bigint, timestamp bigint, open double, high double, low double, close double, "
       "volume double, symbol string, interval string, exchange string, fetched_at bigint")


def _raw(spark, minutes):
    start = 1_704_067_200_000
    return spark.createDataFrame([(m, start + m * 60_000, 1.0, 2.0, 0.5, 1.5, 3.0, "AAAUSDT", "1m", "binance",
                                   start + 10**9) for m in minutes], RAW)


def test_reattached_store_sees_rows_and_appends_nothing(spark, scratch):
    raw = _raw(spark, range(8))
    first = MedallionStore(spark, scratch, "reattach_").create(dim_flags=False)
    assert loads.promote_fact(first, raw).count() == 8
    loads.load_dim_time(first, raw)
    for name in (first.fact_candles, first.dim_time):  # as a new session's catalog begins
        spark.sql(f"DROP TABLE {name}")
    second = MedallionStore(spark, scratch, "reattach_").create()
    assert second.table(second.fact_candles).count() == 8
    assert loads.promote_fact(second, raw).count() == 0
    flags = second.table(second.dim_time).select("is_london_killzone").distinct().collect()
    assert [r[0] for r in flags] == [False]


def test_replayed_batch_finishes_hourly_bars_and_gaps(spark, scratch):
    store = MedallionStore(spark, scratch, "replay_").create()
    raw = _raw(spark, [0, 1, 5, 70])
    handlers = [streams.hourly_bar_handler(store), streams.gap_handler(store)]
    loads.promote_fact(store, raw)  # the run stopped after this step
    for handle in handlers:
        handle(raw, 0)
    assert store.table(store.bars("1h")).count() == 2
    assert sorted(r.missing_count for r in streams.current_gaps(store).collect()) == [3, 64]


def test_append_keeps_the_first_copy_of_each_absent_key(spark, scratch):
    store = MedallionStore(spark, scratch, "copies_").create()
    day = "candle_date"
    rows = loads._candle_date(_raw(spark, [0, 1, 2]).drop("fetched_at"))
    later = rows.withColumn("close", F.lit(9.0)).withColumn("ingest_id", F.col("ingest_id") + 10)
    added = store.append_absent(store.fact_candles, later.filter("ingest_id < 12").unionByName(rows.filter("ingest_id < 1")),
                                loads.FACT_KEY, day, order=["ingest_id"])
    assert sorted((r.ingest_id, r.close) for r in added.collect()) == [(0, 1.5), (11, 9.0)]
    # A stored key stays, also when an earlier copy comes in after it.
    again = store.append_absent(store.fact_candles, rows.unionByName(later), loads.FACT_KEY, day, order=["ingest_id"])
    assert [(r.ingest_id, r.close) for r in again.collect()] == [(2, 1.5)]
    assert store.table(store.fact_candles).count() == 3
