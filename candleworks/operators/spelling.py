"""Giving series stored under misspelt names back to their registered markets."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.schemas import SERIES_KEY


def _folded(name: str) -> Column:
    """A name without outer spaces and with A to Z in lower case; other letters stay as they are."""
    return F.translate(F.trim(F.col(name)), string.ascii_uppercase, string.ascii_lowercase)


def registered_spellings(spellings: DataFrame, series: DataFrame) -> DataFrame:
    """The registered pair of each stored (symbol, exchange) that is spelt otherwise.

    A pair fits when both names are equal but for outer spaces and the case of
    A to Z.  A registered spelling stays as it is; of several that fit, the first in
    code-point order is taken.  Spellings that fit none are not listed.
    """
    fold = {f"_{c}": _folded(c) for c in SERIES_KEY}
    first = (series.select(*SERIES_KEY).withColumns(fold).groupBy(*fold)
             .agg(F.min(F.struct(*SERIES_KEY)).alias("registered")))
    misspelt = spellings.select(*SERIES_KEY).distinct().join(series, SERIES_KEY, "left_anti")
    return misspelt.withColumns(fold).join(first, list(fold)).select(
        *SERIES_KEY, *[F.col(f"registered.{c}").alias(f"registered_{c}") for c in SERIES_KEY])


def respell(candles: DataFrame, corrections: DataFrame) -> DataFrame:
    """Candles with corrected names; all others keep theirs."""
    return candles.join(corrections, SERIES_KEY, "left").withColumns(
        {c: F.coalesce(f"registered_{c}", c) for c in SERIES_KEY}).select(*candles.columns)
