"""Request parameters, the HTTP fetcher with a fake transport, and catch-up planning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from candleworks import schemas
from candleworks.operators import backfill

T0 = 1704067200000


def test_catch_up_pages_tile_the_gap_to_now(spark):
    series = spark.createDataFrame(
        [(1, "AUSDT", "binance", "A", "USDT", 0.01, None, True, None),
         (2, "AUSDT", "kucoin", "A", "USDT", 0.01, dt.datetime(2024, 1, 1), True, None),
         (3, "BUSDT", "binance", "B", "USDT", 0.01, None, False, None)], schemas.TRACKED_SERIES)
    latest = spark.createDataFrame([("AUSDT", "binance", T0), ("BUSDT", "binance", T0)],
                                   "symbol string, exchange string, last_ts bigint")
    now = T0 + 2500 * 60_000
    pages = backfill.plan_catch_up_pages(series, latest, now).orderBy("series_id", "page_no").collect()
    binance = [(p.page_start, p.page_end, p.start_param) for p in pages if p.series_id == 1]
    assert binance == [(T0 + 60_000, T0 + 1001 * 60_000, T0 + 60_000),
                       (T0 + 1001 * 60_000, T0 + 2001 * 60_000, T0 + 1001 * 60_000),
                       (T0 + 2001 * 60_000, now, T0 + 2001 * 60_000)]
    kucoin = [p for p in pages if p.series_id == 2]
    listed = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert kucoin[0].page_start == listed and kucoin[0].request_symbol == "A-USDT"
    assert all(p.series_id != 3 for p in pages)
