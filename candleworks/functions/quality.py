"""Candle checks: why a raw candle row cannot be loaded.

Each reason is a boolean column; :func:`reasons` gathers the ones that apply
into an array in a fixed order.  A check that needs a NULL or non-finite
value, or an unknown interval length, is skipped rather than guessed, so each
defect is reported once under the reason that names it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candleworks.functions import epochs
from candleworks.schemas import CANDLE_COLUMNS, MEASURE_COLUMNS

# Rejection reasons, in the order they are listed for a row.
REASONS = ("missing_field", "non_finite", "negative", "bad_range",
           "bad_interval", "misaligned", "incomplete")

_INF = float("inf")


def is_finite(c: Column) -> Column:
    """True for a number that is neither NULL, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def reason_flags(ms: Column, fetched_at: Column) -> dict[str, Column]:
    """One boolean per reason over the candle columns of the current row.

    ``ms`` is the row's timestamp already read as epoch milliseconds and
    ``fetched_at`` the time the row was received, used to spot a candle that
    had not closed yet.
    """
    values = {c: F.col(c) for c in MEASURE_COLUMNS}
    length = epochs.interval_ms(F.col("interval"))
    missing = F.lit(False)
    for c in CANDLE_COLUMNS:
        col = ms if c == "timestamp" else F.col(c)
        missing = missing | col.isNull()
    non_finite = F.lit(False)
    negative = F.lit(False)
    for c in values.values():
        non_finite = non_finite | (c.isNotNull() & ~is_finite(c))
        negative = negative | (is_finite(c) & (c < F.lit(0.0)))
    o, h, lo, cl = values["open"], values["high"], values["low"], values["close"]
    all_finite = is_finite(o) & is_finite(h) & is_finite(lo) & is_finite(cl)
    bad_range = all_finite & ((h < F.greatest(o, cl)) | (lo > F.least(o, cl)))
    bad_interval = F.col("interval").isNotNull() & length.isNull()
    misaligned = ms.isNotNull() & length.isNotNull() & (F.pmod(ms, length) != F.lit(0))
    incomplete = ms.isNotNull() & length.isNotNull() & fetched_at.isNotNull() & F.coalesce(fetched_at < F.try_add(ms, length), F.lit(True))
    return {
        "missing_field": missing,
        "non_finite": non_finite,
        "negative": negative,
        "bad_range": bad_range,
        "bad_interval": bad_interval,
        "misaligned": misaligned,
        "incomplete": incomplete,
    }


def reasons(ms: Column, fetched_at: Column) -> Column:
    """Array of the reasons that apply, in :data:`REASONS` order; empty if valid.

    Built with ``concat`` of one-element arrays rather than a filter lambda,
    so the expression stays inside whole-stage code generation.
    """
    flags = reason_flags(ms, fetched_at)
    empty = F.array().cast("array<string>")
    return F.concat(*[F.when(flags[r], F.array(F.lit(r))).otherwise(empty) for r in REASONS])


def is_valid(ms: Column, fetched_at: Column) -> Column:
    """True when no reason applies, as one boolean expression."""
    bad = F.lit(False)
    for flag in reason_flags(ms, fetched_at).values():
        bad = bad | flag
    return ~bad
