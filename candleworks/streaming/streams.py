"""Continuous loads of candles and pages into the medallion store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candleworks.functions import epochs
from candleworks.operators import monitoring, replies
from candleworks.operators.bars import with_returns
from candleworks.operators.validation import with_checks
from candleworks.operators.watermarks import series_watermarks
from candleworks.plans import ingestion, loads
from candleworks.schemas import CANDLE_COLUMNS, GOLD_COLUMNS, SERIES_KEY
from candleworks.sources.exchange_api import Fetcher
from candleworks.sources.store import MedallionStore

BatchHandler = Callable[[DataFrame, int], None]


def run(stream: DataFrame, handler: BatchHandler, checkpoint: str, name: str,
        available_now: bool = True, output_mode: str = "append") -> StreamingQuery:
    """Start ``handler`` on every micro-batch of ``stream``.

    With ``available_now`` the query processes what has landed and stops,
    which suits scheduled runs; otherwise it keeps running.  Aggregating
    streams pass ``output_mode="update"`` to receive only changed groups.
    """
    writer = (stream.writeStream.queryName(name).outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _batch_load_id(batch: DataFrame, batch_id: int) -> str:
    """A load id that only this batch of this query has, also after a restart.

    Spark keeps a query's id in its checkpoint, so a repeated batch replaces its own
    rows and another stream on the same store never does.
    """
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query_id or 'batch'}-{batch_id:012d}"


def _valid_minutes(batch: DataFrame) -> DataFrame:
    return (with_checks(batch).filter(F.col("is_valid") & (F.col("interval") == F.lit("1m")))
            .withColumn("timestamp", F.col("ms")))


# --- facts ----------------------------------------------------------------------------

def fact_handler(store: MedallionStore) -> BatchHandler:
    """Promote each batch of raw candles: first valid copy per key, keys never re-inserted."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        loads.promote_fact(store, batch)
    return handle


def facts(store: MedallionStore) -> DataFrame:
    """The fact table with its arrival id."""
    return store.table(store.fact_candles).select(*CANDLE_COLUMNS, "ingest_id")


# --- bronze from pages -------------------------------------------------------------------

def page_handler(store: MedallionStore) -> BatchHandler:
    """Load each batch of landed pages into bronze with quarantine and summary."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        loads.ingest_pages(store, batch, _batch_load_id(batch, batch_id))
    return handle


# --- series watermarks -------------------------------------------------------------------

def watermark_stream(raw_stream: DataFrame) -> DataFrame:
    """Running newest valid one-minute candle per series, a stateful streaming aggregation.

    State is one row per series, kept in the checkpoint; a max never goes down,
    so a late candle never lowers a watermark.
    """
    return (_valid_minutes(raw_stream).groupBy(*SERIES_KEY)
            .agg(F.max("timestamp").alias("last_ts")))


def watermark_handler(store: MedallionStore) -> BatchHandler:
    """Record each batch's updated watermarks under the batch id."""
    table = store.state("series_watermarks")
    store.attach(table, f"""(symbol STRING, exchange STRING,
        last_ts BIGINT, batch_id BIGINT) USING parquet PARTITIONED BY (batch_id)
        LOCATION '{store.root}/silver/state_series_watermarks'""")

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.overwrite_partitions(table, batch.withColumn("batch_id", F.lit(batch_id).cast("long")))
    return handle


def current_watermarks(store: MedallionStore, series: DataFrame) -> DataFrame:
    """Resume point of every tracked series from the recorded updates."""
    log = store.table(store.state("series_watermarks"))
    latest = log.groupBy(*SERIES_KEY).agg(F.max("last_ts").alias("timestamp"))
    return series_watermarks(series, latest)


# --- reject counts -------------------------------------------------------------------------

def reject_handler(store: MedallionStore) -> BatchHandler:
    """Quarantine each batch's rejected rows and record its counts under the batch id."""
    counts = store.state("reject_counts")
    totals = store.state("exchange_rows")
    spark = store.spark
    store.attach(counts, f"""(exchange STRING, reason STRING, `date` DATE,
        `rows` BIGINT, batch_id BIGINT) USING parquet PARTITIONED BY (batch_id)
        LOCATION '{store.root}/silver/state_reject_counts'""")
    store.attach(totals, f"""(exchange STRING, `rows` BIGINT, batch_id BIGINT)
        USING parquet PARTITIONED BY (batch_id) LOCATION '{store.root}/silver/state_exchange_rows'""")

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_id = _batch_load_id(batch, batch_id)
        loads.quarantine_raw(store, batch, load_id)
        rejected = store.table(store.rejected_candles).filter(F.col("load_id") == F.lit(load_id))
        per = (rejected.select("exchange", F.explode("reasons").alias("reason"),
                               epochs.utc_date(F.col("ms")).alias("date"))
               .groupBy("exchange", "reason", "date").agg(F.count(F.lit(1)).alias("rows")))
        store.overwrite_partitions(counts, per.withColumn("batch_id", F.lit(batch_id).cast("long")))
        tot = batch.groupBy("exchange").agg(F.count(F.lit(1)).alias("rows"))
        store.overwrite_partitions(totals, tot.withColumn("batch_id", F.lit(batch_id).cast("long")))
    return handle


def current_reject_counts(store: MedallionStore) -> DataFrame:
    """Rejected rows per exchange, reason and day over all batches, with their share."""
    per = (store.table(store.state("reject_counts")).groupBy("exchange", "reason", "date")
           .agg(F.sum("rows").alias("rows")))
    tot = (store.table(store.state("exchange_rows")).groupBy("exchange")
           .agg(F.sum("rows").alias("exchange_rows")))
    return per.join(tot, "exchange").select("exchange", "reason", "date", "rows",
                                            (F.col("rows") / F.col("exchange_rows")).alias("share"))


# --- hourly bars -----------------------------------------------------------------------------

def hourly_bar_handler(store: MedallionStore) -> BatchHandler:
    """Promote each batch, then rewrite the hourly-bar months its new candles touch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        loads.promote_fact(store, batch)
        # Driven by the batch, not by what was new: a replayed batch finishes an interrupted one.
        loads.refresh_touched(store, _valid_minutes(batch), timeframes=("1h",))
    return handle


def hourly_bars_with_returns(store: MedallionStore) -> DataFrame:
    """Stored hourly bars with returns computed over the previous stored bar."""
    return with_returns(store.table(store.bars("1h"))).select(*GOLD_COLUMNS)


# --- gap alerts ------------------------------------------------------------------------------

def gap_handler(store: MedallionStore) -> BatchHandler:
    """Promote each batch, then recompute the gap state of the days its new candles touch.

    Gaps inside a UTC day are stored per day and rewritten for touched days
    only; each touched day is written with a marker row so a day whose gaps
    were all filled is cleared.  Per series and day the first and last candle
    are kept too, and gaps that straddle days are derived from that summary.
    """
    spark = store.spark
    within = store.state("gaps_within_day")
    days = store.state("series_days")
    store.attach(within, f"""(symbol STRING, exchange STRING, gap_start BIGINT,
        gap_end BIGINT, missing_count BIGINT, gap_day DATE) USING parquet PARTITIONED BY (gap_day)
        LOCATION '{store.root}/silver/state_gaps_within_day'""")
    store.attach(days, f"""(symbol STRING, exchange STRING, first_ts BIGINT,
        last_ts BIGINT, candle_date DATE) USING parquet PARTITIONED BY (candle_date)
        LOCATION '{store.root}/silver/state_series_days'""")

    def handle(batch: DataFrame, batch_id: int) -> None:
        loads.promote_fact(store, batch)
        days_of = _valid_minutes(batch).select(epochs.utc_date(F.col("timestamp")).alias("candle_date"))
        touched = [r[0] for r in days_of.distinct().collect()]
        if not touched:
            return
        fact = store.table(store.fact_candles).filter(F.col("candle_date").isin(touched))
        inside = monitoring.gaps_within_days(fact).withColumn(
            "gap_day", epochs.utc_date(F.col("gap_start") - F.lit(epochs.MINUTE_MS)))
        markers = spark.createDataFrame([(d,) for d in touched], "gap_day date").select(
            F.lit(None).cast("string").alias("symbol"), F.lit(None).cast("string").alias("exchange"),
            F.lit(None).cast("long").alias("gap_start"), F.lit(None).cast("long").alias("gap_end"),
            F.lit(None).cast("long").alias("missing_count"), "gap_day")
        store.overwrite_partitions(within, inside.unionByName(markers).checkpoint(eager=True))
        summary = (fact.groupBy(*SERIES_KEY, "candle_date")
                   .agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")))
        store.overwrite_partitions(days, summary.checkpoint(eager=True))
    return handle


def current_gaps(store: MedallionStore) -> DataFrame:
    """Missing-minute runs from the stored gap state."""
    inside = (store.table(store.state("gaps_within_day")).filter(F.col("symbol").isNotNull())
              .select(*SERIES_KEY, "gap_start", "gap_end", "missing_count"))
    across = monitoring.gaps_across_days(store.table(store.state("series_days")))
    return inside.unionByName(across)


# --- silent series -----------------------------------------------------------------------------

def silence_handler(store: MedallionStore, series: DataFrame) -> BatchHandler:
    """Keep the first and last delivery of each series and hour, and the list of alerts current.

    A batch is merged into the hours it touches by minimum and maximum, so late
    rows correct the list and a repeated batch changes nothing.  Alerts are
    raised against the newest arrival of any series, so a silent one needs no
    row of its own.
    """
    hours, alerts = store.state("delivery_hours"), store.state("silence_alerts")
    store.attach(hours, f"""(symbol STRING, exchange STRING, hour_ms BIGINT, first_at BIGINT, last_at BIGINT, arrival_date DATE)
        USING parquet PARTITIONED BY (arrival_date) LOCATION '{store.root}/silver/state_delivery_hours'""")
    store.attach(alerts, f"""(series_id BIGINT, symbol STRING, exchange STRING, silent_from BIGINT, raised_at BIGINT,
        cleared_at BIGINT) USING parquet LOCATION '{store.root}/silver/state_silence_alerts'""")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = monitoring.delivery_hours(batch).withColumn("arrival_date", epochs.utc_date(F.col("hour_ms"))).checkpoint(eager=True)
        dates = [r[0] for r in fresh.select("arrival_date").distinct().collect()]
        if not dates:
            return
        known = store.table(hours).filter(F.col("arrival_date").isin(dates))
        merged = monitoring.merge_delivery_hours(known.unionByName(fresh), "arrival_date")
        store.overwrite_partitions(hours, merged.checkpoint(eager=True))
        store.replace(alerts, monitoring.silences(store.table(hours), series))
    return handle


def current_silences(store: MedallionStore) -> DataFrame:
    """The alerts as of the last batch; ``cleared_at`` is NULL while a series is silent."""
    return store.table(store.state("silence_alerts"))


# --- pages asked of the exchanges -----------------------------------------------------------------

def exchange_handler(store: MedallionStore, series: DataFrame | None, fetcher: Fetcher) -> BatchHandler:
    """Ask the exchanges for each range that streams in, until it is answered or out of attempts.

    Every reply that was needed is landed as a page, failed ones with their
    error, and the range's outcome is recorded.  A range with an outcome is
    never asked for again, whatever is streamed in twice or after a restart.
    With ``series`` requests carry the parameters of their registered series.
    """
    name = store.state("range_outcomes")
    store.attach(name, f"""(exchange STRING, symbol STRING, range_start BIGINT, range_end BIGINT, attempts INT, reply_id BIGINT,
        candles BIGINT, range_date DATE) USING parquet PARTITIONED BY (range_date) LOCATION '{store.root}/silver/state_range_outcomes'""")

    def handle(batch: DataFrame, batch_id: int) -> None:
        asked = batch.select(*replies.WINDOW).distinct().withColumn("range_date", epochs.utc_date(F.col("range_start")))
        asked = asked.checkpoint(eager=True)
        dates = [r[0] for r in asked.select("range_date").distinct().collect()]
        known = store.table(name).filter(F.col("range_date").isin(dates)) if dates else store.table(name).limit(0)
        due = asked.join(known, replies.WINDOW, "left_anti")
        requests = due if series is None else replies.range_requests(due, series)
        answers = fetcher(requests).checkpoint(eager=True)
        tried = replies.tried_replies(answers).checkpoint(eager=True)
        ingestion.land_pages(store, replies.landed_pages(answers, tried), _batch_load_id(batch, batch_id))
        # Recorded last: a batch that stopped before this line asks again, one that stopped after it doesn't.
        outcomes = replies.window_outcomes(tried).withColumn("range_date", epochs.utc_date(F.col("range_start")))
        store.append(name, outcomes.checkpoint(eager=True))
    return handle


def range_outcomes(store: MedallionStore) -> DataFrame:
    """What came of every range asked for: attempts, the good reply and its candles."""
    return store.table(store.state("range_outcomes")).drop("range_date")


# --- pages through gold ----------------------------------------------------------------------

def bootstrap_history(store: MedallionStore, raw_history: DataFrame) -> None:
    """Load a raw bronze history before the first page batch: bronze, dimension, facts, bars."""
    loads.seed_bronze(store, raw_history)
    bronze = store.table(store.raw_ohlc)
    loads.load_dim_time(store, bronze)
    loads.promote_fact(store, bronze)
    loads.refresh_rollups(store)
    store.publish_gold_views()


def refresh_handler(store: MedallionStore) -> BatchHandler:
    """Take each batch of pages through bronze, the dimension, facts and touched bars."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        appended = loads.ingest_pages(store, batch, _batch_load_id(batch, batch_id))
        loads.load_dim_time(store, appended)
        loads.promote_fact(store, appended)
        loads.refresh_touched(store, appended)
    return handle
