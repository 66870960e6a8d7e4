"""Decoding of exchange payloads, quarantine of failed pages and the bronze load."""

from __future__ import annotations

from candleworks.operators import decode, ingest
from tests.fixtures import pages

T0 = 1704067200000
# Payloads below are made up for the tests.
BINANCE_OK = '[[1704067200000,"100","104","98","103","2",1704067259999]]'
KUCOIN_OK = '{"code":"200000","data":[["1704067200","200","205","210","190","8","1640"]]}'


def test_both_encodings_decode_to_one_schema(spark):
    p = pages(spark, [(1, "binance", "BTCUSDT", T0 + 60_000, 200, BINANCE_OK),
                      (2, "kucoin", "BTCUSDT", T0 + 60_000, 200, KUCOIN_OK),
                      (2, "kucoin", "BTCUSDT", T0 + 60_000, 200, KUCOIN_OK)])
    rows = {r.exchange: r for r in decode.unify_exchanges(p).collect()}
    assert len(rows) == 2
    b, k = rows["binance"], rows["kucoin"]
    assert (b.timestamp, b.open, b.high, b.low, b.close, b.volume) == (T0, 100, 104, 98, 103, 2)
    assert (k.timestamp, k.open, k.high, k.low, k.close, k.volume) == (T0, 200, 210, 190, 205, 8)
    assert (b.interval, b.pos, k.pos) == ("1m", 0, 0)


def test_bad_values_become_null_and_are_rejected(spark):
    bodies = {
        1: '[[1704067200000,"x","104","98","103","2"]]',
        2: '[[1704067200000,"100","104"]]',
        3: '[[1704067200000,"100","104","98","103","NaN"]]',
        4: '[[1704067200000,"100","104","98","103","-2"]]',
        5: '[[1704067200000,"100","101","98","103","2"]]',
        6: '[[1704067200500,"100","104","98","103","2"]]',
        7: BINANCE_OK,
        8: '[[1704067200000,null,"",98,"103","2"]]',
    }
    fetched = {i: T0 + 60_000 for i in bodies}
    fetched[7] = T0 + 30_000
    fetched[6] = T0 + 120_000
    p = pages(spark, [(i, "binance", "BTCUSDT", fetched[i], 200, b) for i, b in bodies.items()])
    got = {r.page_id: list(r.reasons) for r in ingest.check_decoded(decode.unify_exchanges(p)).collect()}
    assert got == {1: ["missing_field"], 2: ["missing_field"], 3: ["non_finite"], 4: ["negative"],
                   5: ["bad_range"], 6: ["misaligned"], 7: ["incomplete"], 8: ["missing_field"]}


def test_quarantine_details(spark):
    p = pages(spark, [
        (1, "binance", "A", T0, None, None),
        (2, "binance", "A", T0, 503, None),
        (3, "binance", "A", T0, 200, None),
        (4, "binance", "A", T0, 200, "[[1,"),
        (5, "binance", "A", T0, 200, '[1, [2]]'),
        (6, "kucoin", "A", T0, 200, '{"code":"400100","msg":"x"}'),
        (7, "kucoin", "A", T0, 200, '{"code":200000,"data":[]}'),
        (8, "kucoin", "A", T0, 200, '{"code":"200000","data":[1,2]}'),
        (9, "kucoin", "A", T0, 200, '{"code":"200000","data":[]}'),
        (10, "binance", "A", T0, 200, "[]"),
        (11, "kucoin", "A", T0, 200, KUCOIN_OK),
        (12, "unlisted", "A", T0, 200, "[]"),
        (13, None, "A", T0, 503, None),
    ])
    got = {r.page_id: r.detail for r in decode.quarantine_pages(p).collect()}
    assert got == {1: "no_response", 2: "http_error", 3: "no_body", 4: "unparsable", 5: "unparsable",
                   6: "envelope_error", 7: "unparsable", 8: "envelope_error", 12: "unparsable", 13: "http_error"}
    assert decode.unify_exchanges(p).count() == 1


def test_new_bronze_rows_first_arrival_and_rerun(spark):
    later = '[[1704067200000,"100","104","98","101","9"]]'
    p = pages(spark, [(2, "binance", "B", T0 + 90_000, 200, later),
                      (1, "binance", "B", T0 + 60_000, 200, BINANCE_OK)])
    decoded = decode.unify_exchanges(p)
    empty = decoded.limit(0)
    first = ingest.new_bronze_rows(decoded, empty).collect()
    assert [(r.page_id, r.close) for r in first] == [(1, 103.0)]
    again = ingest.new_bronze_rows(decoded, ingest.new_bronze_rows(decoded, empty))
    assert again.count() == 0
