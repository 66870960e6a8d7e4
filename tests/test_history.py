"""Bar versions and point-in-time features against bars recomputed from scratch at every moment."""

from __future__ import annotations

import random
from collections import defaultdict
from statistics import stdev

import numpy as np

from candleworks.operators import history
from candleworks.plans import history as histories
from candleworks.plans import loads

T0 = 1704067200000
MINUTE, DAY = 60_000, 86_400_000
SCHEMA = ("ingest_id long, timestamp long, open double, high double, low double, close double, volume double, "
          "symbol string, interval string, exchange string, fetched_at long, collector int")


def copies(days: int, per_day: int):
    """Made-up copies; some are fetched days later with a lower arrival number than the copy before."""
    rng, rows, price = random.Random(4), [], 10.0
    for d in range(days):
        for k in range(per_day):
            at = T0 + d * DAY + rng.randrange(1440) * MINUTE
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                price = max(0.0, price + rng.choice([-0.5, 0, 0.5]))
                late = rng.choice([0, 0, 1, 7, 2000, 5000])
                rows.append((rng.randrange(10**6), at, price, price + 1, price, price + rng.choice([0, 1]), float(rng.randrange(3)), "S", "1m",
                             rng.choice(["x", "y"]), at + (1 + late) * MINUTE, rng.randrange(2)))
    return rows


def bars_as_of(rows: list, moment: int) -> dict:
    winners: dict = {}
    for r in rows:
        key = (r[9], r[1])
        if r[10] <= moment and (key not in winners or (r[0], r[11]) < (winners[key][0], winners[key][11])):
            winners[key] = r
    days = defaultdict(list)
    for (exchange, at), r in sorted(winners.items()):
        days[exchange, (at - T0) // DAY].append(r)
    return {k: (c[0][2], max(r[3] for r in c), min(r[4] for r in c), c[-1][5], sum(r[6] for r in c)) for k, c in days.items()}


def test_history_reproduces_every_past_state(spark):
    rows = copies(6, 12)
    cut = T0 + 3 * DAY
    store = loads.new_store(spark, "test_history")
    table = lambda part: spark.createDataFrame(part, SCHEMA)
    histories.extend_bar_history(store, table([r for r in rows if r[10] < cut]))
    late = table([r for r in rows if r[10] >= cut])
    for _ in range(2):
        extended = histories.extend_bar_history(store, late)
    once = histories.extend_bar_history(loads.new_store(spark, "test_history"), table(rows))
    found = {tuple(r) for r in extended.collect()}
    assert found == {tuple(r) for r in once.collect()}
    for moment in sorted({r[10] for r in rows}):
        valid = {(r[1], (r[2].toordinal() - 738886)): r[5:] for r in found if r[3] <= moment and (r[4] is None or moment < r[4])}
        assert valid == bars_as_of(rows, moment)
    ordered = sorted(found, key=lambda r: r[:4])
    assert all(a[5:] != b[5:] for a, b in zip(ordered, ordered[1:]) if a[:3] == b[:3])


def test_features_use_nothing_fetched_later(spark):
    rows = copies(40, 4)
    versions = histories.extend_bar_history(loads.new_store(spark, "test_features"), spark.createDataFrame(rows, SCHEMA))
    found = {(r.exchange, r.date.toordinal() - 738886): tuple(r)[3:] for r in history.daily_features(versions).collect()}
    expected = {}
    for day in range(40):
        bars = bars_as_of(rows, T0 + (day + 1) * DAY - 1)
        for exchange in ("x", "y"):
            if (exchange, day) in bars:
                series = [bars[k] for k in sorted(bars) if k[0] == exchange]
                close, volume = [b[3] for b in series], [b[4] for b in series][-30:]
                change = lambda i, k: (close[i] - close[i - k]) / close[i - k] if i >= k and close[i - k] else None
                last = len(close) - 1
                returns = [c for c in (change(i, 1) for i in range(max(0, last - 29), last + 1)) if c is not None]
                mean = sum(volume) / len(volume)
                expected[exchange, day] = (close[-1], change(last, 1), change(last, 7), stdev(returns) if len(returns) > 1 else None, volume[-1] / mean if mean else None)
    assert found.keys() == expected.keys()
    for k, row in expected.items():
        assert all(a == b or abs(a - b) < 1e-9 for a, b in zip(found[k], row)), (k, found[k], row)


def test_replaced_minute_restarts_the_running_bar():
    slot = np.array([5, 9, 2, 9, 7])
    prices = np.array([[4.0, 6, 3, 5, 1], [5, 20, 1, 8, 2], [3, 4, 2, 4, 4], [6, 7, 5, 6, 8], [1, 9, 1, 1, 16]])
    states = history._states(slot, prices, np.array([False, False, False, True, False]))
    # The second copy of minute 9 takes back its high of 20 and its volume of 2.
    assert states.tolist() == [[4, 6, 3, 5, 1], [4, 20, 1, 8, 3], [3, 20, 1, 8, 7], [3, 7, 2, 6, 13], [3, 9, 1, 6, 29]]
