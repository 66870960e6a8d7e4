"""The exchange registry: one entry holds everything the engine knows about an exchange.

An entry says how to ask for candles (endpoint, parameter names, interval label, page size,
unit of times, spelling of symbols) and how to read the answer (:class:`Payload`).  Request
planning, fetching, decoding, backfills and repairs all read the registry, so adding an
exchange is adding one entry to :data:`EXCHANGES`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields of a candle in canonical order.
FIELDS = ("timestamp", "open", "high", "low", "close", "volume")


@dataclass(frozen=True)
class Payload:
    """Where a response body keeps its candles.

    ``candles`` is the JSON path of the candle list.  ``keys`` names each of
    :data:`FIELDS` by its position when a candle is an array, or by its key
    when it is an object.  A body with an envelope succeeded when the value at
    ``status`` has the JSON type ``status_type`` and equals ``success``.
    ``time_scale`` turns the candle's time into epoch milliseconds.
    """

    candles: str
    keys: tuple[int, ...] | tuple[str, ...]
    time_scale: int
    status: str | None = None
    status_type: str | None = None
    success: str | None = None

    @property
    def keyed(self) -> bool:
        return isinstance(self.keys[0], str)


@dataclass(frozen=True)
class Exchange:
    """One exchange's candle endpoint.

    ``params`` maps the roles ``symbol``, ``interval``, ``limit``, ``start`` and
    ``end`` to the endpoint's parameter names; a role it lacks is not sent.
    With ``in_seconds`` start and end are sent in epoch seconds, otherwise in
    milliseconds.  Without an ``endpoint`` pages come from a fetcher of the
    caller's own.
    """

    endpoint: str | None
    payload: Payload
    page_minutes: int
    params: Mapping[str, str] = field(default_factory=dict)
    interval: str = "1m"
    page_limit: int | None = None
    in_seconds: bool = False
    dashed_symbols: bool = False


EXCHANGES: dict[str, Exchange] = {
    "binance": Exchange(
        endpoint="https://data-api.binance.vision/api/v3/klines",
        params={"symbol": "symbol", "interval": "interval", "limit": "limit", "start": "startTime", "end": "endTime"},
        page_minutes=1000, page_limit=1000,
        payload=Payload(candles="$", keys=(0, 1, 2, 3, 4, 5), time_scale=1)),
    "kucoin": Exchange(
        endpoint="https://api.kucoin.com/api/v1/market/candles",
        params={"symbol": "symbol", "interval": "type", "start": "startAt", "end": "endAt"},
        page_minutes=1500, interval="1min", in_seconds=True, dashed_symbols=True,
        payload=Payload(candles="$.data", keys=(0, 1, 3, 4, 2, 5), time_scale=1000,
                        status="$.code", status_type="STRING", success="200000")),
    "zellmark": Exchange(
        endpoint=None, page_minutes=1000, in_seconds=True,
        payload=Payload(candles="$.candles", keys=("at", "o", "h", "l", "c", "vol"), time_scale=1000,
                        status="$.ok", status_type="BOOLEAN", success="true")),
}


def setting(pick: Callable[[Exchange], Any], type_name: str, exchanges: Mapping[str, Exchange] = EXCHANGES) -> Column:
    """A registry setting of the row's exchange; NULL for an exchange without an entry."""
    value = F.lit(None)
    for name, exchange in exchanges.items():
        value = F.when(F.col("exchange") == F.lit(name), F.lit(pick(exchange))).otherwise(value)
    return value.cast(type_name)


def request_time(ms: Column) -> Column:
    """A time in the unit that the row's exchange takes; NULL for an exchange without an entry."""
    in_seconds = setting(lambda e: e.in_seconds, "boolean")
    return F.when(in_seconds, F.floor(ms / F.lit(1000)).cast("long")).when(~in_seconds, ms)
