"""Range requests: repairs, onboarding and their replies against a plain re-reading of the JSON bodies."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict

import duckdb
import pytest
from candleworks.operators import replies
from candleworks.operators.reference_sql import reference_sql
from candleworks.plans import loads, repair
from candleworks.sources import landing, tables
from candleworks.streaming import streams
from tests.compare import duck_rows

T0 = 1704067200000
MINUTE = 60_000
NUMBER = re.compile(r"\s*[+-]?(nan|inf|infinity|(\d+\.?\d*|\.\d+)(e[+-]?\d+)?)\s*", re.I)


def number(value):
    text = value if isinstance(value, str) else json.dumps(value)
    return float(text) if NUMBER.fullmatch(text) else None


def body_candles(exchange: str, status: int | None, body: str | None):
    """Candles (ms, open, high, low, close, volume) of a good reply, None for a failed one."""
    try:
        page = json.loads(body) if status == 200 and body is not None else None
    except ValueError:
        return None
    get = lambda c, k: c.get(k) if isinstance(c, dict) else c[k] if k < len(c) else None
    if exchange == "binance":
        found, kind, keys, scale = page, list, (0, 1, 2, 3, 4, 5), 1
    elif exchange == "kucoin" and isinstance(page, dict) and page.get("code") == "200000":
        found, kind, keys, scale = page.get("data"), list, (0, 1, 3, 4, 2, 5), 1000
    elif exchange == "zellmark" and isinstance(page, dict) and page.get("ok") is True:
        found, kind, keys, scale = page.get("candles"), dict, ("at", "o", "h", "l", "c", "vol"), 1000
    else:
        return None
    if not isinstance(found, list) or not all(isinstance(c, kind) for c in found):
        return None
    rows = [[number(get(c, k)) for k in keys] for c in found]
    return [(None if r[0] is None or r[0] != r[0] // 1 else int(r[0]) * scale, *r[1:]) for r in rows]


def is_valid(candle, replied_at: int) -> bool:
    ms, o, h, lo, c, v = candle
    if ms is None or any(x is None or not math.isfinite(x) or x < 0 for x in candle[1:]):
        return False
    return h >= max(o, c) and lo <= min(o, c) and ms % MINUTE == 0 and ms + MINUTE <= replied_at


def answers(data_dir: str) -> dict[tuple, tuple[int, int | None, int | None, list]]:
    """Per window: attempts, the good reply's id and time, and its candles."""
    windows = defaultdict(list)
    for r in duckdb.sql(f"""SELECT exchange, symbol, range_start, range_end, attempt, reply_id, replied_at, http_status, body
                            FROM '{data_dir}/exchange_replies.parquet' WHERE attempt BETWEEN 1 AND 3""").fetchall():
        windows[r[:4]].append(r[4:])
    out = {}
    for window, tries in windows.items():
        for n, (_, reply_id, at, status, body) in enumerate(sorted(tries, key=lambda t: t[:2]), 1):
            candles = body_candles(window[0], status, body)
            out[window] = (n, reply_id, at, candles) if candles is not None else (n, None, None, [])
            if candles is not None:
                break
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_repair_matches_plain_reading(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    cols, rows = duck_rows(data_dir, reference_sql("dedupe_candles"))
    at = [cols.index(c) for c in ("exchange", "symbol", "timestamp")]
    clean = {tuple(r[i] for i in at) for r in rows}
    active = set(duckdb.sql(f"SELECT exchange, symbol FROM '{data_dir}/tracked_series.parquet' WHERE is_active").fetchall())
    expected = set()
    for (exchange, symbol, lo, hi), (attempts, reply_id, replied_at, candles) in answers(data_dir).items():
        missing = {m for m in range(-(-lo // MINUTE) * MINUTE, hi, MINUTE) if (exchange, symbol, m) not in clean}
        if missing and (exchange, symbol) in active:
            got = len(missing & {c[0] for c in candles if is_valid(c, replied_at)})
            split = (len(missing), got, len(missing) - got, 0) if reply_id else (len(missing), 0, 0, len(missing))
            expected.add((exchange, symbol, lo, hi, attempts, *split))
    assert {tuple(r) for r in repair.repair_gaps_job(spark, data_dir).collect()} == expected


def test_onboarded_exchange_has_its_bars(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    days: dict[tuple, dict[int, tuple]] = defaultdict(dict)
    found = sorted((a[2], a[1], w, a[3]) for w, a in answers(data_dir).items() if w[0] == "zellmark" and a[1])
    for replied_at, _, window, candles in found:
        for c in candles:
            if is_valid(c, replied_at):
                days[window[1], c[0] // 86_400_000].setdefault(c[0], c)
    bars = repair.onboard_exchange_job(spark, data_dir)
    assert {r.exchange for r in bars.select("exchange").distinct().collect()} == {"zellmark"}
    daily = {(r.symbol, r.tf_time.date().toordinal() - 719163): (r.open, r.high, r.low, r.close) for r in bars.where("tf = '1d'").collect()}
    assert daily == {k: (m[min(m)][1], max(c[2] for c in m.values()), min(c[3] for c in m.values()), m[max(m)][4]) for k, m in days.items()}


def reply(i, start, attempt, status, body, exchange="binance"):
    return (i, exchange, "AUSDT", T0 + start * MINUTE, T0 + (start + 3) * MINUTE, attempt, T0 + 10**8, status, body, None)


def test_streamed_ranges_are_asked_once(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    recorded = tables.exchange_replies(spark, data_dir)
    asked: list[tuple] = []

    def fetcher(requests):
        asked.extend(tuple(r[c] for c in replies.WINDOW) for r in requests.collect())
        return replies.recorded(recorded)(requests)

    windows = recorded.select(*replies.WINDOW).distinct().orderBy(*replies.WINDOW)
    store = loads.new_store(spark, "test_ranges")
    for part in (windows.limit(20), windows):  # the second landing repeats ranges of the first
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        streams.run(landing.range_stream(spark, f"{scratch}/landing"), streams.exchange_handler(store, None, fetcher), f"{scratch}/checkpoint", "ranges")
    expected = {(*w, n, reply_id, len(candles)) for w, (n, reply_id, _, candles) in answers(data_dir).items()}
    assert {tuple(r) for r in streams.range_outcomes(store).collect()} == expected
    assert len(asked) == len(set(asked)) == len(expected)
