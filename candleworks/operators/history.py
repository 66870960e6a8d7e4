"""Daily bars as they were known at any time, and features that use nothing later.

A candle key may arrive again, and the copy with the lowest arrival number wins even when
it was fetched later.  So a daily bar changes over time; each state it went through is a
version, valid from the fetch that brought it until the next one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions import epochs
from candleworks.operators.validation import with_checks
from candleworks.schemas import BAR_COLUMNS, MEASURE_COLUMNS, SERIES_KEY

KEY = ["timestamp", *SERIES_KEY]
ARRIVAL = ["ingest_id", "collector"]
VERSION_KEY = [*BAR_COLUMNS[:3], "known_from"]
MINUTES = epochs.DAY_MS // epochs.MINUTE_MS
SAME_VOLUME = 1e-9


def winning_copies(copies: DataFrame) -> DataFrame:
    """The copies that were their candle's valid one at some time: lower arrival number than all fetched before.

    Copies that never count leave here, so a minute that arrives many times over
    brings few rows to its day.
    """
    valid = (with_checks(copies).filter(F.col("is_valid") & (F.col("interval") == F.lit("1m"))).withColumn("timestamp", F.col("ms")))
    arrival = F.struct(*ARRIVAL)
    before = Window.partitionBy(*KEY).orderBy("fetched_at", *ARRIVAL).rowsBetween(Window.unboundedPreceding, -1)
    best = F.min(arrival).over(before)
    return (valid.withColumn("best", best).filter(F.col("best").isNull() | (arrival < F.col("best")))
            .select(*KEY, *MEASURE_COLUMNS, *ARRIVAL, "fetched_at"))


def _states(slot: np.ndarray, values: np.ndarray, replaces: np.ndarray) -> np.ndarray:
    """The day's bar after each row: open, high, low, close and volume.

    Between two replaced candles the bar only grows, so running extremes give its
    prices; after a replacement they start again from the candles held.  Volumes
    are always summed in minute order, so a sum doesn't depend on the way there.
    """
    held, states = np.full((MINUTES, len(MEASURE_COLUMNS)), np.nan), np.empty_like(values)
    starts = np.union1d([0], np.flatnonzero(replaces))
    for a, b in zip(starts, [*starts[1:], len(slot)]):
        held[slot[a]] = values[a]
        at = np.flatnonzero(~np.isnan(held[:, 0]))
        now = held[at]
        held[slot[a + 1:b]] = values[a + 1:b]
        run = lambda f, first, rest: f.accumulate(np.concatenate(([first], rest[a + 1:b])))
        states[a:b, 0] = held[run(np.minimum, at[0], slot), 0]
        states[a:b, 1] = run(np.maximum, now[:, 1].max(), values[:, 1])
        states[a:b, 2] = run(np.minimum, now[:, 2].min(), values[:, 2])
        states[a:b, 3] = held[run(np.maximum, at[-1], slot), 3]
    volumes, there = np.zeros(MINUTES), np.zeros(MINUTES, dtype=bool)
    for i, (at, volume) in enumerate(zip(slot.tolist(), values[:, 4].tolist())):
        volumes[at], there[at] = volume, True
        states[i, 4] = volumes[there].sum()
    return states


def _versions(rows: pd.DataFrame) -> pd.DataFrame:
    """Versions of one series' daily bar; rows marked ``known`` are the state an earlier run left."""
    rows = rows.sort_values(["known", "fetched_at", *ARRIVAL], ascending=[False, True, False, False], kind="stable")
    day = int(rows["timestamp"].iloc[0]) // epochs.DAY_MS * epochs.DAY_MS
    slot = ((rows["timestamp"].to_numpy() - day) // epochs.MINUTE_MS).astype(int)
    # A row counts if its arrival number is lower than those of its minute before it.
    rank = np.empty(len(rows), dtype=int)
    rank[np.lexsort([rows[c].to_numpy() for c in reversed(ARRIVAL)])] = np.arange(len(rows))
    counts = rank == pd.Series(rank).groupby(slot).cummin().to_numpy()
    slot, values = slot[counts], rows[MEASURE_COLUMNS].to_numpy()[counts]
    states = _states(slot, values, pd.Series(slot).duplicated().to_numpy())

    fetched, n_known = rows["fetched_at"].to_numpy()[counts], int(rows["known"].to_numpy()[counts].sum())
    series = rows["symbol"].iloc[0], rows["exchange"].iloc[0], day
    previous, out = states[n_known - 1].tolist() if n_known else None, []
    last = np.append(np.diff(fetched[n_known:]) != 0, True)[:len(fetched) - n_known]
    for known_from, now in zip(fetched[n_known:][last].tolist(), states[n_known:][last].tolist()):
        if previous is None or now[:4] != previous[:4] or abs(now[4] - previous[4]) > SAME_VOLUME * max(abs(now[4]), abs(previous[4])):
            out.append((*series, known_from, *now))
            previous = now
    return pd.DataFrame(out, columns=[*SERIES_KEY, "day_ms", "known_from", *MEASURE_COLUMNS])


def new_versions(fresh: DataFrame, known: DataFrame) -> DataFrame:
    """Bar versions that newly fetched copies bring about.

    ``known`` holds the copies that counted before, for the same days.  A task
    sees one series and day at a time.
    """
    rows = fresh.withColumn("known", F.lit(False)).unionByName(known.select(*fresh.columns).withColumn("known", F.lit(True)))
    rows = rows.withColumn("day", F.floor(F.col("timestamp") / F.lit(epochs.DAY_MS)))
    found = rows.groupBy(*SERIES_KEY, "day").applyInPandas(
        lambda group: _versions(group), "symbol string, exchange string, day_ms long, known_from long, " + ", ".join(f"{c} double" for c in MEASURE_COLUMNS))
    return found.select(*SERIES_KEY, epochs.wall_time("day_ms").alias("tf_time"), "known_from", *MEASURE_COLUMNS)


def with_known_to(versions: DataFrame) -> DataFrame:
    """Add when each version was replaced; NULL for the newest."""
    order = Window.partitionBy(*BAR_COLUMNS[:3]).orderBy("known_from")
    return versions.select(*VERSION_KEY, F.lead("known_from").over(order).alias("known_to"), *MEASURE_COLUMNS)


def _features(versions: pd.DataFrame) -> pd.DataFrame:
    """Features of one series, one row per day that had its own bar by the day's end."""
    versions = versions.sort_values("known_day", kind="stable")
    days, closes, volumes, out = [], {}, {}, []
    for known_day, changed in versions.groupby("known_day", sort=True):
        for r in changed.itertuples():
            if r.bar_day not in closes:
                days.append(r.bar_day)
            closes[r.bar_day], volumes[r.bar_day] = r.close, r.volume
        if known_day not in closes:
            continue
        days.sort()
        recent = days[: np.searchsorted(days, known_day) + 1][-31:]
        close, volume = np.array([closes[d] for d in recent]), np.array([volumes[d] for d in recent[-30:]])
        back = lambda k: (close[-1] - close[-1 - k]) / close[-1 - k] if len(close) > k and close[-1 - k] else None
        earlier = close[:-1]
        returns = (close[1:] - earlier)[earlier != 0] / earlier[earlier != 0]
        mean = volume.mean()
        out.append((versions["symbol"].iloc[0], versions["exchange"].iloc[0], known_day, close[-1], back(1), back(7),
                    returns.std(ddof=1) if len(returns) > 1 else None, volume[-1] / mean if mean else None))
    return pd.DataFrame(out, columns=[*SERIES_KEY, "day", "close", "return_1", "return_7", "volatility_30", "volume_ratio"])


def daily_features(history: DataFrame) -> DataFrame:
    """Returns, volatility and relative volume of each series and day, as known when the day ended.

    ``history`` has bar versions with ``known_to``.  Only versions that were
    valid at a day's end reach the series' task: one per bar and day at most.
    """
    known_day, until = (F.floor(F.col(c) / F.lit(epochs.DAY_MS)) for c in ("known_from", "known_to"))
    lasting = history.filter(F.col("known_to").isNull() | (until > known_day)).select(
        *SERIES_KEY, F.unix_date(F.to_date("tf_time")).cast("long").alias("bar_day"), known_day.alias("known_day"), "close", "volume")
    found = lasting.groupBy(*SERIES_KEY).applyInPandas(
        lambda group: _features(group),
        "symbol string, exchange string, day long, close double, return_1 double, return_7 double, volatility_30 double, volume_ratio double")
    return found.select(*SERIES_KEY, F.date_from_unix_date(F.col("day").cast("int")).alias("date"), "close", "return_1", "return_7", "volatility_30", "volume_ratio")
