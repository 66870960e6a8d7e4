"""Decoding landed exchange pages into canonical candle rows.

Bodies are parsed once into Spark's VARIANT type, which keeps JSON types,
so the page shape can be checked exactly (a list of arrays or of objects,
inside an envelope or not) before the candles are read as strings.  Field
values then go through ``try_cast``: a numeric string or number gives its
value, ``"NaN"`` gives NaN and anything else gives NULL, which validation
reports as a missing field.

How each exchange's payload looks is in ``candleworks.exchanges``.
:func:`decode_pages` handles every registered exchange in one pass over the
pages, routing each page by its exchange, and returns candle rows and
failed-page rows together so a load parses each body once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.exchanges import EXCHANGES, Exchange, Payload
from candleworks.schemas import DECODED_COLUMNS, MEASURE_COLUMNS

PAGE_COLUMNS = ["page_id", "exchange", "symbol", "fetched_at"]


# What counts as a number; casts alone would also read "1d" and "0x1p3".
_NUMBER = r"(?i)^\s*[+-]?(nan|inf|infinity|(\d+\.?\d*|\.\d+)(e[+-]?\d+)?)\s*$"


def _number(field: Column) -> Column:
    return F.when(field.try_cast("string").rlike(_NUMBER), field.try_cast("double"))


def _whole_number(field: Column) -> Column:
    """A field read as a whole number; NULL when absent, fractional or not a number."""
    as_double = _number(field)
    whole = as_double == F.rint(as_double)
    plain = F.when(field.try_cast("string").rlike(r"^\s*[+-]?\d+\s*$"), field.try_cast("bigint"))
    return F.coalesce(plain, F.when(whole, as_double.try_cast("bigint")))


def _all_arrays(arr: Column) -> Column:
    return arr.isNotNull() & ~F.exists(arr, lambda e: e.isNull())


def _candidates(name: str, payload: Payload, v: Column) -> dict[str, Column]:
    """Columns read once from a parsed body of exchange ``name``: its candles, each an
    array of strings, and for an envelope the status and whether it has the right JSON type."""
    mine = F.col("exchange") == F.lit(name)
    if payload.keyed:
        found = F.try_variant_get(v, payload.candles, "array<map<string,string>>")
        found = F.transform(found, lambda c: F.when(c.isNotNull(), F.array(
            *[F.try_element_at(c, F.lit(k)) for k in payload.keys])))
    else:
        found = F.try_variant_get(v, payload.candles, "array<array<string>>")
    read = {f"_arr_{name}": F.when(mine, found)}
    if payload.status:
        status = F.try_variant_get(v, payload.status, "variant")
        read[f"_status_{name}"] = F.when(mine, F.try_variant_get(v, payload.status, "string"))
        read[f"_status_typed_{name}"] = F.when(mine, F.schema_of_variant(status) == F.lit(payload.status_type))
    return read


def _shape_detail(name: str, payload: Payload) -> Column:
    """Failure detail of an HTTP-200 body of exchange ``name``, NULL when it has the right shape."""
    arrays_ok = _all_arrays(F.col(f"_arr_{name}"))
    if not payload.status:
        return F.when(~arrays_ok, F.lit("unparsable"))
    typed = F.coalesce(F.col(f"_status_typed_{name}"), F.lit(False))
    ok = typed & (F.col(f"_status_{name}") == F.lit(payload.success)) & arrays_ok
    return F.when(~typed, F.lit("unparsable")).when(~ok, F.lit("envelope_error"))


def _by_exchange(exchanges: Mapping[str, Exchange], pick: Callable[[str, Payload], Column]) -> Column:
    expr = F.lit(None)
    for name, exchange in exchanges.items():
        expr = F.when(F.col("exchange") == F.lit(name), pick(name, exchange.payload)).otherwise(expr)
    return expr


def _routed(pages: DataFrame, exchanges: Mapping[str, Exchange], keep: Sequence[str] = PAGE_COLUMNS) -> DataFrame:
    """Each page with its failure ``detail``, or NULL and its candles in ``_elements``.

    Each body is parsed and converted once: the projections are staged so
    the parsed value and the candle arrays are computed before they are
    used several times.
    """
    known = F.coalesce(F.col("exchange").isin(*exchanges), F.lit(False))
    parsed = (pages
              .select(*keep, "http_status", F.col("body").isNull().alias("_no_body"),
                      F.try_parse_json("body").alias("_v")))
    read: dict[str, Column] = {}
    for name, exchange in exchanges.items():
        read.update(_candidates(name, exchange.payload, F.col("_v")))
    shaped = parsed.select(*keep, "http_status", "_no_body", *[c.alias(n) for n, c in read.items()])
    detail = (F.when(F.col("http_status").isNull(), F.lit("no_response"))
              .when(F.col("http_status") != F.lit(200), F.lit("http_error"))
              .when(F.col("_no_body"), F.lit("no_body"))
              .when(~known, F.lit("unparsable"))
              .otherwise(_by_exchange(exchanges, _shape_detail)))
    return (shaped.withColumn("detail", detail)
            .select(*keep, "detail", F.when(F.col("detail").isNull(), _by_exchange(
                exchanges, lambda name, payload: F.col(f"_arr_{name}"))).alias("_elements")))


def page_outcomes(pages: DataFrame, exchanges: Mapping[str, Exchange] = EXCHANGES) -> DataFrame:
    """Every page without its body, with its failure ``detail``, or NULL and the number of ``candles`` it holds."""
    keep = [c for c in pages.columns if c not in ("http_status", "body")]
    return _routed(pages, exchanges, keep).select(*keep, "detail", F.size("_elements").cast("long").alias("candles"))


def decode_pages(pages: DataFrame, exchanges: Mapping[str, Exchange] | None = None) -> DataFrame:
    """Candle rows and failed-page rows of every page, or of the given exchanges' pages only.

    A candle row has ``pos`` set and ``detail`` NULL.  A failed page gives one
    row with ``pos`` NULL and ``detail`` one of ``no_response``,
    ``http_error``, ``no_body``, ``unparsable`` or ``envelope_error``; a page
    that parses but holds no candles gives no row.  A page of an unregistered
    exchange has no known shape and fails as ``unparsable``.  Pages landed twice give
    their rows twice (see :func:`candles` and :func:`failures`).
    """
    if exchanges is None:
        exchanges = EXCHANGES
    else:
        pages = pages.filter(F.col("exchange").isin(*exchanges))
    exploded = _routed(pages, exchanges).select(
        *PAGE_COLUMNS, "detail", F.posexplode_outer("_elements").alias("pos", "_e"))
    rows = exploded.filter(F.col("detail").isNotNull() | F.col("pos").isNotNull())
    # One CASE per element puts its fields in canonical order (time, open,
    # high, low, close, volume); each field is then read once by position.
    canonical = _by_exchange(exchanges, lambda name, payload: F.col("_e") if payload.keyed else F.array(
        *[F.get(F.col("_e"), k) for k in payload.keys]))
    scale = _by_exchange(exchanges, lambda name, payload: F.lit(payload.time_scale).cast("long"))
    ordered = rows.select("page_id", "pos", "symbol", "exchange", "fetched_at", "detail",
                          canonical.alias("_f"), scale.alias("_scale"))
    f = F.col("_f")
    ts = F.try_multiply(_whole_number(f[0]), F.col("_scale"))
    return ordered.select(
        "page_id", F.col("pos").cast("int").alias("pos"), ts.cast("long").alias("timestamp"),
        *[_number(f[i + 1]).alias(m) for i, m in enumerate(MEASURE_COLUMNS)],
        "symbol", F.lit("1m").alias("interval"), "exchange", "fetched_at", "detail")


def candle_rows(decoded: DataFrame) -> DataFrame:
    """Candle rows of :func:`decode_pages`, repeated for a page landed twice."""
    return decoded.filter(F.col("pos").isNotNull()).select(*DECODED_COLUMNS)


def candles(decoded: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Candle rows of :func:`decode_pages`, one copy of a page landed twice.

    With the ``pages`` they come from, only candles of pages landed more than
    once are compared; all others stay where they are.
    """
    rows = candle_rows(decoded)
    if pages is None:
        return rows.distinct()
    # Page ids alone, so the list is small beside the candles.
    twice = F.broadcast(pages.groupBy("page_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("page_id"))
    return rows.join(twice, "page_id", "left_anti").unionByName(rows.join(twice, "page_id", "left_semi").distinct())


def failures(decoded: DataFrame) -> DataFrame:
    """Failed pages of :func:`decode_pages`, one row per page."""
    return (decoded.filter(F.col("detail").isNotNull())
            .select("page_id", "exchange", "symbol", "fetched_at",
                    F.lit("bad_page").alias("reason"), "detail").distinct())


def decode_binance(pages: DataFrame) -> DataFrame:
    """Binance pages to candles: fields are time (ms), open, high, low, close, volume."""
    return candles(decode_pages(pages, {"binance": EXCHANGES["binance"]}))


def decode_kucoin(pages: DataFrame) -> DataFrame:
    """Kucoin pages to candles: fields are time (s), open, close, high, low, volume."""
    return candles(decode_pages(pages, {"kucoin": EXCHANGES["kucoin"]}))


def unify_exchanges(pages: DataFrame, exchanges: Mapping[str, Exchange] | None = None) -> DataFrame:
    """All pages routed to their exchange's format, as one candle schema.

    Pages of unregistered exchanges give no candles; :func:`quarantine_pages` lists them.  The same candle from
    overlapping pages appears once per page; deduplication happens on load.
    """
    return candles(decode_pages(pages, exchanges))


def quarantine_pages(pages: DataFrame) -> DataFrame:
    """Pages that yield no candles because the request or the payload failed.

    ``detail`` is the first failure that applies: ``no_response``,
    ``http_error``, ``no_body``, ``unparsable`` (not JSON of the exchange's
    shape) or ``envelope_error`` (kucoin code other than success, or data
    that is not an array of arrays).  Pages that parse but hold no candles
    are not failures.
    """
    return failures(decode_pages(pages))
