"""Loads through the medallion store, and jobs that run them over ``data_dir``.

Order of a full run: pages -> bronze (:func:`ingest_pages`), bronze -> time
dimension (:func:`load_dim_time`), bronze -> fact (:func:`promote_fact`),
fact -> stored bars (:func:`refresh_rollups`), bars -> gold views
(:func:`publish_gold`).  Every load appends only absent keys or rewrites
only the partitions it recomputes, so re-running any step changes nothing.

The ``*_job`` functions take ``(spark, data_dir)``, build a fresh store under
the session's checkpoint root, run the load over the landed tables and return
what they read back from the written tables.
"""

from __future__ import annotations

import calendar
import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from candleworks import session as sessions
from candleworks.functions import epochs
from candleworks.operators import analytics
from candleworks.operators import bars as bar_ops
from candleworks.operators import decode, ingest, liquidity, neighbours, spelling, timedim
from candleworks.operators.dedupe import clean_candles, first_arrival, valid_minutes
from candleworks.operators.validation import with_checks
from candleworks.schemas import BAR_COLUMNS, CANDLE_COLUMNS, DIM_COLUMNS, SERIES_KEY
from candleworks.sources import tables
from candleworks.sources.store import BRONZE_TABLE_COLUMNS, MedallionStore

# Series first: stored candles are sorted by their key, and neighbours of a series compress well.
FACT_KEY = ["symbol", "exchange", "timestamp"]
BRONZE_KEY = ["symbol", "exchange", "interval", "timestamp"]
# Arrival order of a bronze row: ingest sequence first, then the collector's rank, then page order.
BRONZE_ORDER = ["ingest_id", "collector", "fetched_at", "page_id", "pos"]


def new_store(spark: SparkSession, name: str, dim_flags: bool = True) -> MedallionStore:
    """A fresh, empty store for one run under the session's checkpoint root."""
    root = sessions.new_run_dir(spark, name)
    prefix = f"cw_{uuid.uuid4().hex[:10]}_"
    return MedallionStore(spark, root, prefix).create(dim_flags=dim_flags)


def _candle_date(df: DataFrame) -> DataFrame:
    return df.withColumn("candle_date", epochs.utc_date(F.col("timestamp")))


# --- bronze -----------------------------------------------------------------------

def quarantine_raw(store: MedallionStore, raw: DataFrame, load_id: str) -> None:
    """Write raw rows that fail a check, with their reasons, to the quarantine table."""
    rejected = (with_checks(raw).filter(~F.col("is_valid"))
                .select(F.lit("raw").alias("source"), "ingest_id",
                        F.lit(None).cast("long").alias("page_id"), F.lit(None).cast("int").alias("pos"),
                        *CANDLE_COLUMNS, "fetched_at", "ms", "reasons", F.lit(load_id).alias("load_id")))
    store.overwrite_partitions(store.rejected_candles, rejected)


def seed_bronze(store: MedallionStore, raw: DataFrame, load_id: str = "history") -> DataFrame:
    """Load the valid one-minute candles of a raw history into bronze, first arrival per key."""
    order = [c for c in ("ingest_id", "collector") if c in raw.columns]
    rows = valid_minutes(raw).select(
        *CANDLE_COLUMNS, *order, F.lit(None).cast("long").alias("page_id"),
        F.lit(None).cast("int").alias("pos"), F.lit(None).cast("long").alias("fetched_at"),
        F.lit(load_id).alias("load_id"))
    return store.append_absent(store.raw_ohlc, _candle_date(rows), BRONZE_KEY, "candle_date", order=order)


def decoded_pages(pages: DataFrame) -> DataFrame:
    """Pages decoded once; the cached rows serve every step of a load, which then reads plain columns.

    Nothing is copied to storage: rows of a lost executor are decoded again from the
    landed pages.  Call ``unpersist`` after the load.
    """
    return decode.decode_pages(pages).persist(StorageLevel.MEMORY_AND_DISK)


def ingest_pages(store: MedallionStore, pages: DataFrame, load_id: str | None = None,
                 parsed: DataFrame | None = None) -> DataFrame:
    """Load landed pages into bronze and return the appended candles.

    Failed pages go to quarantine with their failure, rejected candles with
    their reasons; valid candles whose key bronze lacks are appended, first
    arrival by ``(fetched_at, page_id, pos)``; a per-series summary is written.
    Re-running the same load appends nothing.  ``parsed`` may hold the pages as
    :func:`decoded_pages` gives them.
    """
    load_id = load_id or uuid.uuid4().hex
    if parsed is None:
        parsed = decoded_pages(pages)
        try:
            return ingest_pages(store, pages, load_id, parsed)
        finally:
            parsed.unpersist()
    quarantined = decode.failures(parsed).withColumn("load_id", F.lit(load_id))
    store.overwrite_partitions(store.quarantine_pages, quarantined)
    decoded = decode.candles(parsed, pages)
    rejected = (ingest.rejected_candles(decoded)
                .select(F.lit("page").alias("source"), F.lit(None).cast("long").alias("ingest_id"),
                        "page_id", "pos", *CANDLE_COLUMNS, "fetched_at",
                        F.col("timestamp").alias("ms"), "reasons", F.lit(load_id).alias("load_id")))
    store.overwrite_partitions(store.rejected_candles, rejected)
    # Copies of a page landed twice are equal, so the append may choose among them.
    candidates = ingest.valid_candles(decode.candle_rows(parsed)).select(
        *CANDLE_COLUMNS, F.lit(None).cast("long").alias("ingest_id"), "page_id", "pos", "fetched_at",
        F.lit(load_id).alias("load_id"))
    appended = store.append_absent(store.raw_ohlc, _candle_date(candidates), BRONZE_KEY, "candle_date", load_id,
                                   order=ingest.PAGE_ORDER)
    summary = ingest.load_summary(pages, decoded, decode.failures(parsed), appended)
    store.overwrite_partitions(store.load_summary, summary.withColumn("load_id", F.lit(load_id)))
    return appended


# --- silver -----------------------------------------------------------------------

def promote_fact(store: MedallionStore, bronze: DataFrame) -> DataFrame:
    """Append the valid one-minute bronze candles whose key the fact table lacks.

    ``bronze`` is raw-shaped (the store's bronze table or a raw history): it is
    validated, and the first arrival of each key that the fact table lacks is
    appended, so a key already there is never updated.  Returns the appended
    rows.
    """
    order = [c for c in BRONZE_ORDER if c in bronze.columns]
    rows = valid_minutes(bronze)
    if "ingest_id" not in order:
        rows = rows.withColumn("ingest_id", F.lit(None).cast("long"))
    rows = rows.select(*CANDLE_COLUMNS, "ingest_id", *[c for c in order if c != "ingest_id"])
    return store.append_absent(store.fact_candles, _candle_date(rows), FACT_KEY, "candle_date", order=order)


def promote_arrivals(store: MedallionStore, bronze: DataFrame, until_ms: int | None = None) -> DataFrame:
    """Promote only the bronze rows fetched since the last run, candles of any age among them.

    Each run covers the fetch times from where the last one ended up to
    ``until_ms`` (excluded; by default just past the newest row) and records
    that end once its candles are stored, so an interrupted run is repeated
    whole.  Rows that land after a run with an earlier fetch time are left to
    :func:`repair_layers`.  Returns the appended candles.
    """
    progress = store.state("promotion")
    store.attach(progress, f"(fetched_until BIGINT) USING parquet LOCATION '{store.root}/silver/state_promotion'")
    since = store.table(progress).agg(F.max("fetched_until")).first()[0]
    arrived = bronze if since is None else bronze.filter(F.col("fetched_at") >= F.lit(since))
    if until_ms is None:
        newest = arrived.agg(F.max("fetched_at")).first()[0]
        until_ms = since if newest is None else newest + 1
    if until_ms is None or until_ms == since:
        return store.table(store.fact_candles).limit(0)
    appended = promote_fact(store, arrived.filter(F.col("fetched_at") < F.lit(until_ms)))
    store.append(progress, store.spark.createDataFrame([(until_ms,)], "fetched_until bigint"))
    return appended


def load_dim_time(store: MedallionStore, bronze: DataFrame) -> DataFrame:
    """Append dimension rows for the valid bronze epochs the dimension lacks.

    Only the new epochs are derived.  When the stored dimension predates the
    flag columns, rows are written without them.
    """
    epochs_df = timedim.valid_epochs(bronze)
    fresh = timedim.new_epochs(epochs_df, store.table(store.dim_time))
    with_flags = "is_london_killzone" in store.columns(store.dim_time)
    rows = timedim.dim_rows(fresh, with_flags=with_flags).checkpoint(eager=True)
    store.append(store.dim_time, rows)
    return rows


def rebuild_dim_time(store: MedallionStore) -> DataFrame:
    """Recompute every stored dimension row in place; no epoch is lost or added.

    The stored epochs are checkpointed first, which cuts the lineage to the
    table so it can be overwritten.
    """
    stored = store.table(store.dim_time).select("epoch").checkpoint(eager=True)
    store.replace(store.dim_time, timedim.dim_rows(stored))
    return store.table(store.dim_time)


# --- rollups and gold -------------------------------------------------------------

def _bars_for_store(candles: DataFrame, timeframe: str) -> DataFrame:
    out = bar_ops.resample(candles, timeframe)
    return out.withColumn("period", F.trunc(F.to_date("tf_time"), "month"))


def refresh_rollups(store: MedallionStore, excluded: DataFrame | None = None) -> None:
    """Rebuild every timeframe's stored bars from the fact table, replacing old contents.

    Candles whose key is in ``excluded`` are left out of the bars.
    """
    fact = store.table(store.fact_candles)
    if excluded is not None:
        fact = fact.join(excluded.select(*FACT_KEY), FACT_KEY, "left_anti")
    for tf in epochs.TIMEFRAMES:
        store.replace(store.bars(tf), _bars_for_store(fact, tf))


def screen_bad_ticks(store: MedallionStore) -> DataFrame:
    """Log candles whose price jumps away and straight back, and rebuild the published bars without them.

    The stored candles stay as they are.  Returns the log, ``silver.state_bad_ticks``.
    """
    log = store.state("bad_ticks")
    store.attach(log, f"""(`timestamp` BIGINT, symbol STRING, exchange STRING, close DOUBLE, before DOUBLE,
        after DOUBLE, ingest_id BIGINT) USING parquet LOCATION '{store.root}/silver/state_bad_ticks'""")
    store.replace(log, neighbours.bad_ticks(store.table(store.fact_candles)))
    refresh_rollups(store, store.table(log))
    store.publish_gold_views()
    return store.table(log)


def conform_series(store: MedallionStore, series: DataFrame) -> DataFrame:
    """Give facts stored under misspelt names back to their registered series, and rebuild the bars.

    Where both spellings hold a minute, the lower arrival number wins.  Only days
    with a misspelt candle are rewritten; no bar is left under a spelling that
    was merged.  Returns the corrections made; a second run finds none.
    """
    fact = store.table(store.fact_candles)
    corrections = spelling.registered_spellings(fact, series).checkpoint(eager=True)
    dates = [r[0] for r in fact.join(corrections, SERIES_KEY, "left_semi").select("candle_date").distinct().collect()]
    if dates:
        respelt = spelling.respell(fact.filter(F.col("candle_date").isin(dates)), corrections)
        store.overwrite_partitions(store.fact_candles, first_arrival(respelt, FACT_KEY, ["ingest_id"]).checkpoint(eager=True))
    refresh_rollups(store)
    return corrections


def store_volume_summaries(store: MedallionStore, candles: DataFrame) -> DataFrame:
    """Write the daily volume summaries of every month in ``candles``, which must hold those months whole."""
    name = store.state("volume_summaries")
    store.attach(name, f"""(symbol STRING, exchange STRING, candle_date DATE, n BIGINT, step INT, points ARRAY<DOUBLE>,
        period DATE) USING parquet PARTITIONED BY (period) LOCATION '{store.root}/silver/state_volume_summaries'""")
    fresh = liquidity.daily_summaries(candles).withColumn("period", F.trunc("candle_date", "month"))
    store.overwrite_partitions(name, fresh)
    return store.table(name)


def _bar_dates(starts: list[dt.date], timeframe: str) -> list[dt.date]:
    """All UTC dates that bars starting on ``starts`` cover."""
    days = {"1w": lambda d: 7, "1mth": lambda d: calendar.monthrange(d.year, d.month)[1]}.get(timeframe, lambda d: 1)
    return sorted({d + dt.timedelta(days=i) for d in starts for i in range(days(d))})


def _merge_bars(store: MedallionStore, timeframe: str, rebuilt: DataFrame, fresh: DataFrame, months: list[dt.date]) -> None:
    """Swap ``fresh`` bars in for those named by ``rebuilt``; other bars of the months keep their values."""
    name = store.bars(timeframe)
    kept = store.table(name).filter(F.col("period").isin(months)).join(rebuilt, BAR_COLUMNS[:3], "left_anti")
    store.overwrite_partitions(name, kept.unionByName(fresh).checkpoint(eager=True))


def refresh_touched(store: MedallionStore, batch_candles: DataFrame, timeframes: tuple[str, ...] = epochs.TIMEFRAMES,
                    candles: DataFrame | None = None) -> dict[str, list[dt.date]]:
    """Recompute only the stored bars that a batch of candles falls in, for every timeframe.

    Touched bars are rebuilt whole from ``candles`` (the fact table by
    default), read only on the dates those bars cover, and merged with the
    untouched bars of their months.  The result equals a full rebuild, and a
    retry gives the same bars.  The months (first days) rewritten are returned
    per timeframe; the lists are bounded by the time the batch spans.
    """
    source = store.table(store.fact_candles) if candles is None else _candle_date(candles)
    # Every longer bar starts on the hour, so the hours name all touched bars.
    hours = batch_candles.select(*SERIES_KEY, epochs.bucket_start(F.col("timestamp"), "1h").alias("hour_ms"))
    hours = hours.distinct().checkpoint(eager=True)
    touched: dict[str, list[dt.date]] = {}
    for tf in timeframes:
        bars = hours.select(*SERIES_KEY, epochs.bucket_start(F.col("hour_ms"), tf).alias("bar_ms")).distinct()
        starts = [r[0] for r in bars.select(epochs.utc_date(F.col("bar_ms"))).distinct().collect()]
        touched[tf] = sorted({d.replace(day=1) for d in starts})
        if not starts:
            continue
        near = source.filter(F.col("candle_date").isin(_bar_dates(starts, tf)))
        rebuilt = bars.select(*SERIES_KEY, epochs.wall_time(F.col("bar_ms")).alias("tf_time"))
        # Summed up before they are picked: then bars are shuffled, not the candles of those dates.
        fresh = _bars_for_store(near, tf).join(rebuilt, BAR_COLUMNS[:3], "left_semi")
        _merge_bars(store, tf, rebuilt, fresh, touched[tf])
    return touched


def repair_layers(store: MedallionStore, bronze: DataFrame) -> DataFrame:
    """Bring dimension, facts and bars back in step with bronze after an interrupted run.

    Missing facts and their dimension rows are appended and stored bars that
    differ from a full rebuild are replaced.  Returns, per layer and series
    with a repair, the rows added and changed.  A repeated repair gives the
    same tables and finds nothing.
    """
    load_dim_time(store, bronze)
    appended = promote_fact(store, bronze)
    found = [appended.groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("added"), F.lit(0).cast("long").alias("changed"))
             .withColumn("layer", F.lit("fact"))]
    fact = store.table(store.fact_candles)
    for tf in epochs.TIMEFRAMES:
        stored = store.table(store.bars(tf))
        repaired = bar_ops.changed_bars(_bars_for_store(fact, tf), stored).checkpoint(eager=True)
        months = [r[0] for r in repaired.select("period").distinct().collect()]
        if months:
            _merge_bars(store, tf, repaired.select(*BAR_COLUMNS[:3]), repaired.select(*BAR_COLUMNS, "period"), months)
        found.append(repaired.groupBy(*SERIES_KEY).agg(F.count_if(F.col("change") == "new").alias("added"),
                                                       F.count_if(F.col("change") == "changed").alias("changed"))
                     .withColumn("layer", F.lit(tf)))
    return reduce(DataFrame.unionByName, found).select("layer", *SERIES_KEY, "added", "changed")


def stored_bars(store: MedallionStore) -> DataFrame:
    """All stored bars with a ``tf`` column."""
    parts = [store.table(store.bars(tf)).select(F.lit(tf).alias("tf"), *BAR_COLUMNS)
             for tf in epochs.TIMEFRAMES]
    return reduce(DataFrame.unionByName, parts)


def publish_gold(store: MedallionStore) -> DataFrame:
    """Create the gold views and return them together with a ``tf`` column."""
    store.publish_gold_views()
    parts = [store.spark.table(store.gold_view(tf)).select(F.lit(tf).alias("tf"), "*")
             for tf in epochs.TIMEFRAMES]
    return reduce(DataFrame.unionByName, parts)


# --- jobs over data_dir -------------------------------------------------------------

def validate_candles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rejected raw rows, then return every row's checks."""
    store = new_store(spark, "validate_candles")
    raw = tables.raw_ohlc(spark, data_dir)
    quarantine_raw(store, raw, "raw")
    stored = store.table(store.rejected_candles)
    valid = (with_checks(raw).filter(F.col("is_valid"))
             .select("ingest_id", "ms", "is_valid", "reasons"))
    return valid.unionByName(stored.select("ingest_id", "ms", F.lit(False).alias("is_valid"), "reasons"))


def ingest_bronze_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze holding the clean history of ``raw_ohlc``, then one load of the landed pages.

    Returns the candles the load appended, read back from bronze.
    """
    store = new_store(spark, "ingest_bronze")
    seed_bronze(store, tables.raw_ohlc(spark, data_dir))
    load_id = uuid.uuid4().hex
    ingest_pages(store, tables.kline_pages(spark, data_dir), load_id)
    return (store.table(store.raw_ohlc).filter(F.col("load_id") == F.lit(load_id))
            .select(*ingest.BRONZE_COLUMNS))


def load_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-series summary written by one load of the landed pages."""
    store = new_store(spark, "load_summary")
    seed_bronze(store, tables.raw_ohlc(spark, data_dir))
    load_id = uuid.uuid4().hex
    ingest_pages(store, tables.kline_pages(spark, data_dir), load_id)
    return store.table(store.load_summary).filter(F.col("load_id") == F.lit(load_id)).drop("load_id")


def promote_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after promoting ``raw_ohlc`` as bronze into an empty fact table."""
    store = new_store(spark, "promote_fact")
    promote_fact(store, tables.raw_ohlc(spark, data_dir))
    return store.table(store.fact_candles).select(*CANDLE_COLUMNS)


def load_dim_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored time dimension after loading every valid epoch of ``raw_ohlc``."""
    store = new_store(spark, "load_dim_time")
    load_dim_time(store, tables.raw_ohlc(spark, data_dir))
    return store.table(store.dim_time).select(*DIM_COLUMNS)


def _silver(spark: SparkSession, data_dir: str, name: str) -> MedallionStore:
    store = new_store(spark, name)
    raw = tables.raw_ohlc(spark, data_dir)
    load_dim_time(store, raw)
    promote_fact(store, raw)
    return store


def refresh_rollups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars of all five timeframes after a full rebuild from the fact table."""
    store = _silver(spark, data_dir, "refresh_rollups")
    refresh_rollups(store)
    return stored_bars(store)


def publish_gold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five gold views, with returns over the stored bars, together with ``tf``."""
    store = _silver(spark, data_dir, "publish_gold")
    refresh_rollups(store)
    return publish_gold(store)


def session_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns per trading session, read from the published view of enriched candles."""
    store = _silver(spark, data_dir, "session_returns")
    return analytics.session_returns(spark.table(store.publish_candle_view()))


def screen_bad_ticks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of suspect candles after promoting ``raw_ohlc`` and publishing bars without them."""
    store = new_store(spark, "screen_bad_ticks")
    promote_fact(store, tables.raw_ohlc(spark, data_dir))
    return screen_bad_ticks(store)


def conform_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold bars after misspelt candles went back to their registered series."""
    store = new_store(spark, "conform_series")
    promote_fact(store, tables.raw_ohlc(spark, data_dir))
    conform_series(store, tables.tracked_series(spark, data_dir))
    return publish_gold(store)


def liquidity_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume quantiles per day, week and month, read from stored daily summaries alone."""
    store = new_store(spark, "liquidity_quantiles")
    summaries = store_volume_summaries(store, clean_candles(tables.raw_ohlc(spark, data_dir)))
    return reduce(DataFrame.unionByName, [liquidity.volume_quantiles(summaries, tf) for tf in ("1d", "1w", "1mth")])


def medallion_inventory(store: MedallionStore) -> DataFrame:
    """Every table and view of the store scanned by name: layer, name, columns and rows.

    One aggregate per table, unioned lazily; nothing is collected.
    """
    names = [store.raw_ohlc, store.quarantine_pages, store.rejected_candles, store.load_summary,
             store.fact_candles, store.dim_time, *[store.bars(tf) for tf in epochs.TIMEFRAMES],
             *[store.gold_view(tf) for tf in epochs.TIMEFRAMES]]
    parts = []
    for name in names:
        db, table = name.split(".")
        layer = store._layer[db]
        cols = ",".join(store.columns(name))
        parts.append(store.table(name).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(layer).alias("layer"), F.lit(table).alias("table"),
                             F.lit(cols).alias("columns"), "rows"))
    return reduce(DataFrame.unionByName, parts)


def medallion_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the layers and typed tables twice (re-runnable), run one full load, list the tables.

    Bronze gets the clean history of ``raw_ohlc`` and one load of the landed
    pages; silver the dimension, facts and bars; gold the five views.
    """
    store = new_store(spark, "medallion_tables")
    store.create()
    seed_bronze(store, tables.raw_ohlc(spark, data_dir))
    ingest_pages(store, tables.kline_pages(spark, data_dir))
    bronze = store.table(store.raw_ohlc)
    load_dim_time(store, bronze)
    promote_fact(store, bronze)
    refresh_rollups(store)
    store.publish_gold_views()
    return medallion_inventory(store)
