"""Merged backfill ranges, price spikes and stored volume summaries against brute-force versions."""

from __future__ import annotations

import random
from collections import defaultdict
from statistics import median

from candleworks import schemas
from candleworks.operators import backfill, liquidity, neighbours

T0 = 1704067200000  # a Monday and the first of a month
MINUTE, DAY = 60_000, 1440


def test_merged_requests_ask_each_minute_once(spark):
    rng = random.Random(1)
    series = spark.createDataFrame([(1, "A", "binance", "A", "", 0.1, None, True, None), (2, "B", "kucoin", "B", "", 0.1, None, True, None),
                                    (3, "C", "elsewhere", "C", "", 0.1, None, True, None)], schemas.TRACKED_SERIES)
    requests = [(i, rng.randrange(1, 5), T0 + rng.randrange(-3, 40_000) * 30_001, rng.choice([None, T0 + rng.randrange(40_000) * 30_000]), None, None) for i in range(60)]
    requests += [(100, 1, T0, T0, None, None), (101, 1, T0 + 1, T0 + 2, None, None)]
    candles = [(s, e, T0 + k * MINUTE) for s, e in (("A", "binance"), ("B", "kucoin"), ("A", "kucoin")) for k in rng.sample(range(20_000), 3000)]
    now = T0 + 15_000 * MINUTE
    schema = "request_id long, series_id long, range_start long, range_end long, requested_at timestamp, requested_by string"
    found = {(r.series_id, r.run_start): tuple(r)[2:] for r in backfill.merge_requests(
        spark.createDataFrame(requests, schema), series, spark.createDataFrame(candles, "symbol string, exchange string, timestamp long"), now).collect()}
    asked = defaultdict(list)
    for _, s, a, b, *_ in requests:
        lo, hi = sorted((a, now if b is None else b))
        if s < 4 and range(-(-lo // MINUTE), -(-hi // MINUTE)):
            asked[s].append(range(-(-lo // MINUTE), -(-hi // MINUTE)))
    expected = {}
    for s, ranges in asked.items():
        minutes = set().union(*ranges)
        for first in (m for m in minutes if m - 1 not in minutes):
            last = first
            while last + 1 in minutes:
                last += 1
            stored = sum(c[:2] == ("A", "binance") and s == 1 or c[:2] == ("B", "kucoin") and s == 2 for c in candles if first * MINUTE <= c[2] <= last * MINUTE)
            n, size = last - first + 1, {1: 1000, 2: 1500}.get(s)
            expected[s, first * MINUTE] = ((last + 1) * MINUTE, sum(first <= r.start <= last for r in ranges), n, stored, size and -(-n // size))
    assert found == expected


def test_spikes_are_found_across_days_and_gaps(spark):
    rng, candles = random.Random(2), []
    for symbol, share in (("busy", 0.3), ("rare", 0.002)):
        price = 100.0
        for k in (k for k in range(12 * DAY) if rng.random() < share):
            price *= 1.5 if rng.random() < 0.003 else 1.001
            candles.append((symbol, "x", T0 + k * MINUTE, price * rng.choice([1] * 60 + [0, 1.3, 0.7]), len(candles)))
    found = {(r.symbol, r.timestamp): (r.before, r.after, r.ingest_id) for r in neighbours.bad_ticks(
        spark.createDataFrame(candles, "symbol string, exchange string, timestamp long, close double, ingest_id long")).collect()}
    expected = {}
    for symbol in ("busy", "rare"):
        rows = [c for c in candles if c[0] == symbol]
        for i, (_, _, at, close, ingest_id) in enumerate(rows):
            sides = [c[3] for c in rows[max(0, i - 5) : i]], [c[3] for c in rows[i + 1 : i + 6]]
            if all(sides):
                before, after = map(median, sides)
                if close > 1.2 * before and close > 1.2 * after or close < 0.8 * before and close < 0.8 * after:
                    expected[symbol, at] = (before, after, ingest_id)
    assert found == expected and len(found) > 20


def test_quantiles_from_summaries_keep_their_rank(spark):
    rng, candles = random.Random(3), []
    for symbol, share in (("busy", 1.0), ("half", 0.4), ("rare", 0.001)):
        candles += [(symbol, "x", T0 + k * MINUTE, rng.choice([0.0, 1.0, rng.random() * 9, rng.paretovariate(1)])) for k in range(40 * DAY) if rng.random() < share]
    summaries = liquidity.daily_summaries(spark.createDataFrame(candles, "symbol string, exchange string, timestamp long, volume double")).cache()
    assert all(len(r.points) <= liquidity.POINTS for r in summaries.collect())
    for timeframe, days in (("1d", 1), ("1w", 7)):
        periods = defaultdict(list)
        for symbol, _, at, volume in candles:
            periods[symbol, (at - T0) // (days * DAY * MINUTE)].append(volume)
        rows = liquidity.volume_quantiles(summaries, timeframe).collect()
        assert len(rows) == len(periods)
        for r in rows:
            volumes = sorted(periods[r.symbol, (r.tf_time.toordinal() - 738886) // days])
            assert r.n == len(volumes)
            for percent, value in ((5, r.q05), (50, r.q50), (95, r.q95)):
                wanted = -(-percent * r.n // 100)
                ranks = [k for k, v in enumerate(volumes, 1) if v == value]
                assert min(abs(k - wanted) for k in ranks) <= (r.n / 100 if r.n >= 100 else 0)
