"""Repairing gaps and bringing in new exchanges: ranges asked again, answered once, loaded like pages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.operators import decode, ingest, replies
from candleworks.operators.ranges import minutes_inside
from candleworks.operators.replies import WINDOW
from candleworks.plans import ingestion, loads
from candleworks.schemas import SERIES_KEY
from candleworks.sources import tables
from candleworks.sources.exchange_api import Fetcher
from candleworks.sources.store import MedallionStore


def _ask(store: MedallionStore, requests: DataFrame, fetcher: Fetcher) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ask for every range once: the replies that were needed, their decoded pages and the candles they added to bronze."""
    load_id = uuid.uuid4().hex
    # Asking has side effects, so the replies are kept before anything reads them twice.
    answers = fetcher(requests).checkpoint(eager=True)
    tried = replies.tried_replies(answers).checkpoint(eager=True)
    pages = ingestion.land_pages(store, replies.landed_pages(answers, tried), load_id)
    parsed = loads.decoded_pages(pages)
    return tried, parsed, loads.ingest_pages(store, pages, load_id, parsed)


def repair_gaps(store: MedallionStore, series: DataFrame, windows: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Ask again for the windows of active series that lack minutes, and load what the exchanges still have.

    Windows that earlier runs could not reach are asked for too; those still
    without a good reply are kept for the next run.  New candles go to bronze,
    the fact table and the touched bars; failed replies and rejected candles to
    quarantine.  A second run appends nothing.

    Returns per window: attempts, and its missing minutes split into
    ``recovered``, ``no_candle`` (the exchange answered without them: quiet
    minutes) and ``unreachable`` (no good reply).
    """
    active = series.filter(F.col("is_active")).select(*SERIES_KEY)
    asked = windows.select(*WINDOW).unionByName(ingestion.unreachable_windows(store)).distinct()
    bronze = store.table(store.raw_ohlc).filter(F.col("interval") == F.lit("1m"))
    gaps = replies.missing_minutes(asked.join(active, SERIES_KEY, "left_semi"), bronze).checkpoint(eager=True)
    # What was stored before the load decides which minutes count as recovered.
    before = minutes_inside(gaps, bronze).select(*WINDOW, "timestamp").checkpoint(eager=True)
    tried, parsed, appended = _ask(store, replies.range_requests(gaps, series), fetcher)
    ingestion.refresh_silver(store, appended)

    outcomes = replies.window_outcomes(tried)
    answers = outcomes.select(*WINDOW, F.col("reply_id").alias("page_id"))
    valid = ingest.valid_minutes(decode.candles(parsed)).join(answers, ["page_id", *SERIES_KEY])
    found = (valid.filter((F.col("timestamp") >= F.col("range_start")) & (F.col("timestamp") < F.col("range_end")))
             .select(*WINDOW, "timestamp").distinct().join(before, [*WINDOW, "timestamp"], "left_anti")
             .groupBy(*WINDOW).agg(F.count(F.lit(1)).alias("recovered")))
    zero = F.lit(0).cast("long")
    recovered, answered = F.coalesce("recovered", zero), F.col("reply_id").isNotNull()
    report = (gaps.join(outcomes, WINDOW, "left").join(found, WINDOW, "left").select(
        *WINDOW, F.coalesce("attempts", F.lit(0)).alias("attempts"), "missing", recovered.alias("recovered"),
        F.when(answered, F.col("missing") - recovered).otherwise(zero).alias("no_candle"),
        F.when(answered, zero).otherwise(F.col("missing")).alias("unreachable"))).checkpoint(eager=True)
    parsed.unpersist()
    ingestion.keep_unreachable(store, report.filter(F.col("unreachable") > 0))
    return report


def onboard_exchange(store: MedallionStore, exchange: str, symbols: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Load the history of an exchange that nothing is stored of yet, and publish its gold bars.

    ``symbols`` lists the markets to take up.  The first request has no start
    time, as there is nothing to resume from.  Everything else the engine needs
    to know is the exchange's registry entry.  Returns the published bars.
    """
    none = F.lit(None).cast("long")
    requests = symbols.select(F.lit(exchange).alias("exchange"), "symbol", none.alias("range_start"), none.alias("range_end"))
    _, parsed, appended = _ask(store, requests.distinct(), fetcher)
    parsed.unpersist()
    ingestion.refresh_silver(store, appended)
    return loads.publish_gold(store).filter(F.col("exchange") == F.lit(exchange))


# --- jobs over data_dir -------------------------------------------------------------

def repair_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the recorded ranges of every active series, with the recorded replies as the exchanges' answers."""
    store = loads.new_store(spark, "repair_gaps")
    loads.seed_bronze(store, tables.raw_ohlc(spark, data_dir))
    loads.promote_fact(store, store.table(store.raw_ohlc))
    answers = tables.exchange_replies(spark, data_dir)
    windows = answers.select(*WINDOW).distinct()
    return repair_gaps(store, tables.tracked_series(spark, data_dir), windows, replies.recorded(answers))


def onboard_exchange_job(spark: SparkSession, data_dir: str, exchange: str = "zellmark") -> DataFrame:
    """Take up an exchange from its recorded replies and return its gold bars."""
    answers = tables.exchange_replies(spark, data_dir)
    symbols = answers.filter(F.col("exchange") == F.lit(exchange)).select("symbol")
    return onboard_exchange(loads.new_store(spark, "onboard_exchange"), exchange, symbols, replies.recorded(answers))
