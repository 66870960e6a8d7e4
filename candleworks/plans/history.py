"""Stored histories: every version of each daily bar, and the features known at each day's end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candleworks.functions import epochs
from candleworks.operators import history
from candleworks.operators.history import ARRIVAL, KEY, MEASURE_COLUMNS, VERSION_KEY
from candleworks.plans import loads
from candleworks.sources import tables
from candleworks.sources.store import MedallionStore

VALUES = ", ".join(f"{c} DOUBLE" for c in MEASURE_COLUMNS)


def extend_bar_history(store: MedallionStore, copies: DataFrame) -> DataFrame:
    """Add the versions that newly fetched candle copies bring about; returns the whole history.

    ``copies`` are the rows fetched since the last run, all of them; rows fetched
    earlier must have been given before.  The copies that count so far are kept
    per candle, so older rows are never read again, and the result equals one
    run over everything.  A repeated run adds nothing.
    """
    versions, state = store.state("bar_versions"), store.state("bar_copies")
    store.attach(versions, f"""(symbol STRING, exchange STRING, tf_time TIMESTAMP_NTZ, known_from BIGINT, {VALUES}, period DATE)
        USING parquet PARTITIONED BY (period) LOCATION '{store.root}/silver/state_bar_versions'""")
    store.attach(state, f"""(`timestamp` BIGINT, symbol STRING, exchange STRING, {VALUES}, ingest_id BIGINT, collector INT,
        fetched_at BIGINT, candle_date DATE) USING parquet PARTITIONED BY (candle_date) LOCATION '{store.root}/silver/state_bar_copies'""")
    dated = lambda df: df.withColumn("candle_date", epochs.utc_date(F.col("timestamp")))
    fresh = dated(history.winning_copies(copies)).checkpoint(eager=True)
    dates = [r[0] for r in fresh.select("candle_date").distinct().collect()]
    if dates:
        known = store.table(state).filter(F.col("candle_date").isin(dates))
        found = history.new_versions(fresh, known).withColumn("period", F.trunc(F.to_date("tf_time"), "month"))
        store.append_absent(versions, found.checkpoint(eager=True), VERSION_KEY, "period")
        first = Window.partitionBy(*KEY).orderBy(*ARRIVAL)
        kept = known.unionByName(fresh).withColumn("n", F.row_number().over(first)).filter(F.col("n") == 1).drop("n")
        store.overwrite_partitions(state, kept.checkpoint(eager=True))
    return history.with_known_to(store.table(versions))


def extend_daily_features(store: MedallionStore, bar_history: DataFrame, now_ms: int | None = None) -> DataFrame:
    """Add the features of days that have none yet; stored rows stay as they are.

    With ``now_ms`` only days that had ended by then are added, so that a running
    day isn't stored half known.
    """
    name = store.state("daily_features")
    store.attach(name, f"""(symbol STRING, exchange STRING, `date` DATE, close DOUBLE, return_1 DOUBLE, return_7 DOUBLE,
        volatility_30 DOUBLE, volume_ratio DOUBLE) USING parquet LOCATION '{store.root}/silver/state_daily_features'""")
    features = history.daily_features(bar_history)
    if now_ms is not None:
        features = features.filter(F.col("date") < epochs.utc_date(F.lit(now_ms)))
    store.append_absent(name, features, ["symbol", "exchange", "date"])
    return store.table(name)


def bar_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each daily bar, from the candle copies of both collectors."""
    return extend_bar_history(loads.new_store(spark, "bar_history"), tables.candle_copies(spark, data_dir))


def point_in_time_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily features of every series, each row from what had been fetched by the end of its day."""
    store = loads.new_store(spark, "point_in_time_features")
    return extend_daily_features(store, extend_bar_history(store, tables.candle_copies(spark, data_dir)))
