"""The medallion store: bronze, silver and gold databases of typed Parquet tables.

Tables are created re-runnably (``IF NOT EXISTS``) at fixed locations under
one root, so a new session re-attaches to existing data by creating the store
again.  Base tables are insert-only; a key is appended only when it is
absent, which makes every load idempotent.  Parquet has no primary keys or
MERGE, so this holds for one writer per table at a time.

Layout: candles are partitioned by UTC date, bars by the month their bar
starts in, so loads and refreshes touch only the partitions they need.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.functions import epochs
from candleworks.operators.dedupe import first_arrival
from candleworks.schemas import CANDLE_COLUMNS, DIM_FLAG_COLUMNS

CANDLE_DDL = ("`timestamp` BIGINT, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, "
              "symbol STRING, `interval` STRING, exchange STRING")
DIM_BASE_DDL = ("epoch BIGINT, utc_timestamp TIMESTAMP_NTZ, `date` DATE, `year` INT, `month` INT, "
                "`day` INT, `hour` INT, `minute` INT, iso_week INT, weekday INT, is_weekend BOOLEAN, "
                "session STRING")
# Rows written before the flags existed read false, also when a later session re-attaches.
DIM_FLAGS_DDL = ("is_london_killzone BOOLEAN DEFAULT false, is_ny_killzone BOOLEAN DEFAULT false, "
                 "is_london_ny_overlap BOOLEAN DEFAULT false")
BAR_DDL = ("symbol STRING, exchange STRING, tf_time TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, "
           "low DOUBLE, close DOUBLE, volume DOUBLE, period DATE")

BRONZE_TABLE_COLUMNS = ["timestamp", "open", "high", "low", "close", "volume", "symbol", "interval",
                        "exchange", "ingest_id", "page_id", "pos", "fetched_at", "load_id", "candle_date"]
FACT_TABLE_COLUMNS = ["timestamp", "open", "high", "low", "close", "volume", "symbol", "interval",
                      "exchange", "ingest_id", "candle_date"]
BAR_TABLE_COLUMNS = ["symbol", "exchange", "tf_time", "open", "high", "low", "close", "volume", "period"]


class MedallionStore:
    """Databases ``<prefix>bronze``, ``<prefix>silver`` and ``<prefix>gold`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze = f"{prefix}bronze"
        self.silver = f"{prefix}silver"
        self.gold = f"{prefix}gold"
        self._layer = {self.bronze: "bronze", self.silver: "silver", self.gold: "gold"}

    # -- names -------------------------------------------------------------------
    @property
    def raw_ohlc(self) -> str:
        return f"{self.bronze}.raw_ohlc"

    @property
    def quarantine_pages(self) -> str:
        return f"{self.bronze}.quarantine_pages"

    @property
    def rejected_candles(self) -> str:
        return f"{self.bronze}.rejected_candles"

    @property
    def load_summary(self) -> str:
        return f"{self.bronze}.load_summary"

    @property
    def fact_candles(self) -> str:
        return f"{self.silver}.fact_candles"

    @property
    def dim_time(self) -> str:
        return f"{self.silver}.dim_time"

    @property
    def candle_view(self) -> str:
        return f"{self.silver}.v_candles"

    def bars(self, timeframe: str) -> str:
        return f"{self.silver}.mv_ohlc_{timeframe}"

    def gold_view(self, timeframe: str) -> str:
        return f"{self.gold}.v_ohlc_{timeframe}"

    def state(self, name: str) -> str:
        """A table of derived state kept by a stream (watermarks, counts, gaps)."""
        return f"{self.silver}.state_{name}"

    def _loc(self, db: str, table: str = "") -> str:
        return f"{self.root}/{self._layer[db]}" + (f"/{table}" if table else "")

    # -- DDL -----------------------------------------------------------------------
    def attach(self, name: str, definition: str) -> None:
        """Create a table unless the catalog has it, and take up partitions already in its folder."""
        if self.spark.catalog.tableExists(name):
            return
        partitioned = "PARTITIONED BY" in definition
        # The mode belongs to the table, so writers that share a session can't change each other's.
        options = " OPTIONS (partitionOverwriteMode 'dynamic')" if partitioned else ""
        self.spark.sql(f"CREATE TABLE {name} {definition}{options}")
        if partitioned:
            try:
                self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
            except Py4JJavaError as error:
                # A new table has no folder before its first write.
                if "FileNotFoundException" not in str(error.java_exception):
                    raise

    def create(self, dim_flags: bool = True) -> MedallionStore:
        """Create every database and table that does not exist yet.

        ``dim_flags=False`` creates the first release of the time dimension,
        without the three session flags (see :meth:`add_dim_flags`).
        """
        sql = self.spark.sql
        for db in (self.bronze, self.silver, self.gold):
            sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self._loc(db)}'")
        self.attach(self.raw_ohlc, f"""({CANDLE_DDL}, ingest_id BIGINT,
                page_id BIGINT, pos INT, fetched_at BIGINT, load_id STRING, candle_date DATE)
                USING parquet PARTITIONED BY (candle_date) LOCATION '{self._loc(self.bronze, 'raw_ohlc')}'""")
        self.attach(self.quarantine_pages, f"""(page_id BIGINT, exchange STRING,
                symbol STRING, fetched_at BIGINT, reason STRING, detail STRING, load_id STRING)
                USING parquet PARTITIONED BY (load_id) LOCATION '{self._loc(self.bronze, 'quarantine_pages')}'""")
        self.attach(self.rejected_candles, f"""(source STRING, ingest_id BIGINT,
                page_id BIGINT, pos INT, {CANDLE_DDL}, fetched_at BIGINT, ms BIGINT, reasons ARRAY<STRING>,
                load_id STRING)
                USING parquet PARTITIONED BY (load_id) LOCATION '{self._loc(self.bronze, 'rejected_candles')}'""")
        self.attach(self.load_summary, f"""(exchange STRING, symbol STRING,
                pages BIGINT, failed_pages BIGINT, received BIGINT, rejected BIGINT, duplicate BIGINT,
                inserted BIGINT, load_id STRING)
                USING parquet PARTITIONED BY (load_id) LOCATION '{self._loc(self.bronze, 'load_summary')}'""")
        self.attach(self.fact_candles, f"""({CANDLE_DDL}, ingest_id BIGINT, candle_date DATE)
                USING parquet PARTITIONED BY (candle_date) LOCATION '{self._loc(self.silver, 'fact_candles')}'""")
        dim_ddl = DIM_BASE_DDL + (", " + DIM_FLAGS_DDL if dim_flags else "")
        self.attach(self.dim_time, f"""({dim_ddl})
                USING parquet LOCATION '{self._loc(self.silver, 'dim_time')}'""")
        for tf in epochs.TIMEFRAMES:
            self.attach(self.bars(tf), f"""({BAR_DDL})
                    USING parquet PARTITIONED BY (period) LOCATION '{self._loc(self.silver, f'mv_ohlc_{tf}')}'""")
        return self

    def add_dim_flags(self) -> list[str]:
        """Add the session flag columns the dimension lacks, defaulting to false.

        Columns already present are skipped, so the change can be re-run.
        Returns the columns added.
        """
        present = {f.name for f in self.spark.table(self.dim_time).schema}
        missing = [c for c in DIM_FLAG_COLUMNS if c not in present]
        if missing:
            cols = ", ".join(f"{c} BOOLEAN DEFAULT false" for c in missing)
            self.spark.sql(f"ALTER TABLE {self.dim_time} ADD COLUMNS ({cols})")
        return missing

    def publish_candle_view(self) -> str:
        """The enriched candles as ``silver.v_candles``: facts with their calendar and session columns."""
        dim = ", ".join(f"d.`{c}`" for c in self.columns(self.dim_time) if c != "epoch")
        facts = ", ".join(f"f.`{c}`" for c in CANDLE_COLUMNS)
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {self.candle_view} AS
            SELECT {facts}, {dim} FROM {self.fact_candles} f JOIN {self.dim_time} d ON f.`timestamp` = d.epoch""")
        return self.candle_view

    def publish_gold_views(self) -> None:
        """One gold view per timeframe: the nine published columns over the stored bars.

        Returns are computed by the view, so they follow the stored bars
        without a refresh of their own.
        """
        for tf in epochs.TIMEFRAMES:
            self.spark.sql(f"""
                CREATE OR REPLACE VIEW {self.gold_view(tf)} AS
                SELECT symbol, exchange, tf_time, open, high, low, close, volume,
                       try_divide(close - prev, prev) AS pct_change
                FROM (SELECT *, lag(close) OVER (PARTITION BY symbol, exchange ORDER BY tf_time) AS prev
                      FROM {self.bars(tf)}) b""")

    # -- reads and writes ----------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def columns(self, name: str) -> list[str]:
        return [f.name for f in self.spark.table(name).schema]

    def _prepared(self, name: str, df: DataFrame) -> DataFrame:
        # Rebalance on the partition column: adaptive execution merges small
        # write tasks and splits a skewed partition instead of writing one
        # file per task and partition value.
        out = df.select(*self.columns(name))
        cols = [c.name for c in self.spark.catalog.listColumns(name) if c.isPartition]
        return out.hint("rebalance", *cols) if cols else out

    def append(self, name: str, df: DataFrame, placed: bool = False) -> None:
        """Append rows, matching columns by name to the table's order.

        ``placed`` rows already lie in few tasks per partition value and are
        written from there.
        """
        rows = df.select(*self.columns(name)) if placed else self._prepared(name, df)
        rows.write.insertInto(name)
        self.spark.catalog.refreshTable(name)

    def overwrite_partitions(self, name: str, df: DataFrame) -> None:
        """Replace exactly the partitions that ``df`` holds rows for; a table without partitions, whole."""
        self._prepared(name, df).write.insertInto(name, overwrite=True)
        self.spark.catalog.refreshTable(name)

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the whole table's contents; ``df`` must not read the table itself."""
        cols = [c.name for c in self.spark.catalog.listColumns(name) if c.isPartition]
        if not cols:
            self.overwrite_partitions(name, df)
            return
        (self._prepared(name, df).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(*cols).parquet(self._loc(*name.split("."))))
        self.spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(name)

    def append_absent(self, name: str, df: DataFrame, key: Sequence[str], partition: str | None = None,
                      load_id: str | None = None, order: Sequence[str] = ()) -> DataFrame:
        """Append the rows of ``df`` whose key the table lacks; return them.

        With a ``partition`` column, which must follow from the key, ``df`` may
        hold a key several times: the row that sorts first by ``order`` counts.
        The table is then read only in the partitions ``df`` touches, and rows
        move once: the shuffle that brings the copies of a key together also
        lays the rows out for the partitions' files.  Without one, ``df`` must
        hold one row per key.

        New rows are written once: what is returned reads the files that this
        append added.  With a ``load_id``, rows that an earlier, interrupted run
        of the same load appended are returned too, so later layers can catch up.
        """
        values = [] if partition is None else [r[0] for r in df.select(partition).distinct().collect()]
        columns = [c for c in df.columns if c in self.columns(name)]

        def stored() -> DataFrame:
            rows = self.table(name)
            if partition is None:
                return rows
            return rows.filter(F.col(partition).isin(values)) if values else rows.limit(0)

        target = stored()
        before = set(target.inputFiles())
        if partition is None:
            self.append(name, df.join(target.select(*key), list(key), "left_anti"))
        else:
            rows = df.withColumn("_fresh", F.lit(1))
            if before:
                # As in a join, a key with a missing part equals no stored one.
                known = target.select(partition, *key).dropna(subset=list(key)).withColumn("_fresh", F.lit(0))
                rows = rows.unionByName(known, allowMissingColumns=True)
            place = [partition, *key]
            first = first_arrival(rows.repartitionByRange(*place), place, ["_fresh", *order])
            self.append(name, first.filter(F.col("_fresh") == 1), placed=True)
        if load_id is not None and partition is not None:
            return stored().filter(F.col("load_id") == F.lit(load_id))
        added = [unquote(path) for path in stored().inputFiles() if path not in before]
        rows = self.table(name)
        if not added:
            return rows.limit(0).select(*columns)
        read = self.spark.read.schema(rows.schema).option("basePath", self._loc(*name.split(".")))
        return read.parquet(*added).select(*columns)
