"""candleworks: a Spark engine for multi-exchange price candles (OHLCV).

It decodes exchange payloads into one candle schema, validates and
deduplicates them, loads them idempotently through bronze, silver and gold
tables, tags them with calendar and trading-session attributes, reports
missing intervals and resamples them into hourly, four-hour, daily, weekly
and monthly bars with close-to-close returns.

Layout:

* ``candleworks.functions`` - column expressions (epochs, calendar, checks).
* ``candleworks.sources``   - typed readers, stream sources and the medallion store.
* ``candleworks.operators`` - pure ``DataFrame -> DataFrame`` building blocks.
* ``candleworks.plans``     - jobs of ``(spark, data_dir)`` that read the tables and run them.
* ``candleworks.streaming`` - Structured Streaming loaders built on ``foreachBatch``.
"""

__version__ = "0.1.0"
