"""WARC archives written and read by Spark, with record bounds verified as a chain.

Archives are plain WARC files: records one after another, revisit records in place of
payloads already stored. Reading cuts files at every `WARC/1.0` line, in parallel and at
any byte; but a payload can hold such a line too. So each candidate record states where
its successor begins, and only records that the chain from the start of the file reaches
count, found by pointer jumping over offsets alone. What lies between two of them is payload.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm.storage import written
from candleworks.session import new_run_dir

# The profile that the format asks of revisit records whose payload was stored before.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
MAGIC = "WARC/1.0\r\n"
BLANK = "\r\n\r\n"
LEAST_SHARED_BYTES = 100
RECORDS_PER_FILE = 50_000


def _first_pages(pages: DataFrame, digest: Column) -> DataFrame:
    """The smallest page_id of each payload that is shared and long enough to refer to."""
    shared = pages.where(F.octet_length("html") >= LEAST_SHARED_BYTES).groupBy(digest.alias("shared_digest"))
    return shared.agg(F.min("page_id").alias("first_page"), F.count("*").alias("n")).where("n > 1").drop("n")


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write one record per page, payload first seen in full and afterwards as a revisit.

    `pages` needs page_id, url and html; a null html is an empty payload, a null url an empty
    one, and line ends in a url are removed. Of equal payloads of 100 bytes or more the page
    with the smallest id is the response. An empty table gives a folder without records.
    """
    digest = F.sha2(F.coalesce("html", F.lit("")), 256)
    firsts = written(_first_pages(pages, digest), "shared_payloads")
    rows = pages.select("page_id", "url", "html", digest.alias("digest")).join(firsts, F.col("digest") == F.col("shared_digest"), "left")
    revisit = F.col("first_page").isNotNull() & (F.col("first_page") != F.col("page_id"))
    payload = F.when(revisit, "").otherwise(F.coalesce("html", F.lit("")))
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", name(F.col("page_id"))), ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), "[\r\n]", "")), ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        ("WARC-Refers-To", F.when(revisit, name(F.col("first_page")))), ("WARC-Profile", F.when(revisit, F.lit(SAME_PAYLOAD))), ("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.octet_length(payload).cast("string")),
    ]
    header = F.concat_ws("\r\n", *(F.when(value.isNotNull(), F.concat(F.lit(f"{key}: "), value)) for key, value in fields))
    record = F.concat(F.lit(MAGIC), header, F.lit(BLANK), payload)
    rows.select(record.alias("value")).write.option("lineSep", BLANK).option("maxRecordsPerFile", records_per_file).text(path)


def _field(header: Column, name: str) -> Column:
    found = F.regexp_extract(header, rf"(?m)^{name}: ([^\r\n]*)", 1)
    return F.when(found != "", found)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """What lies between `WARC/1.0` lines, in any file split."""
    return spark.read.option("lineSep", MAGIC).text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))


def reached(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which candidates the chain from the first one reaches, by doubling jumps; offsets ascend."""
    end = len(offsets)
    jump = np.append(np.searchsorted(offsets, successors), end)
    exact = np.append(offsets, -1)[jump[:-1]] == successors
    jump[:-1][~exact] = end
    found = np.zeros(end + 1, dtype=bool)
    found[:1] = True
    while True:
        more = found.copy()
        more[jump[found]] = True
        if (more == found).all():
            return more[:-1]
        found, jump = more, jump[jump]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read archives back: one row per record that the chain from its file's start reaches.

    Returns file, offset, record_id, record_type, refers_to, target_uri, stated_digest,
    payload_bytes and payload_digest (SHA-256 of the bytes found). Candidates inside payloads
    are rejected. A file's chain is followed in one task, over a few numbers per record; its
    payloads stay where they are, except those that hold a `WARC/1.0` line, which are put
    together from their parts. A broken chain ends the file's records there.
    """
    raw = F.col("value").cast("binary")
    header = F.substring_index("value", BLANK, 1)
    head = F.octet_length(header)
    stated = _field(header, "Content-Length").try_cast("long")
    body = F.substring(raw, F.col("head") + 5, F.col("stated").cast("int"))
    rows = _segments(spark, path).withColumns({"head": head, "stated": stated, "size": F.octet_length("value").cast("long"), "row": F.monotonically_increasing_id(), "header": header})
    whole = F.col("size") >= F.col("head") + 4 + F.col("stated")
    columns = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "refers_to": "WARC-Refers-To", "target_uri": "WARC-Target-URI", "stated_digest": "WARC-Payload-Digest"}
    index = rows.select(
        "file", "block", "row", "size", "head", "stated", F.xxhash64("value").alias("content"), F.when(whole, F.sha2(body, 256)).alias("payload_digest"),
        *(_field(F.col("header"), field).alias(name) for name, field in columns.items()))
    index = written(index, "archive_segments")

    def chain(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["block", "row"], ignore_index=True)
        size = part["size"].to_numpy()
        # A segment begins behind its magic line; what stands before the first one has none.
        begins = np.concatenate([[0], np.cumsum(size + len(MAGIC))[:-1]]) if len(part) else size
        offset = begins - len(MAGIC)
        candidate = part["stated"].notna().to_numpy() & (np.arange(len(part)) > 0)
        successor = begins + part["head"].to_numpy() + part["stated"].fillna(0).to_numpy().astype(np.int64) + 2 * len(BLANK)
        true = np.zeros(len(part), dtype=bool)
        places = np.flatnonzero(candidate)
        if len(places) and offset[places[0]] == size[0]:
            true[places] = reached(offset[places], successor[places])
        record = np.maximum.accumulate(np.where(true, np.arange(len(part)), -1))
        return pd.DataFrame({"file": part["file"], "row": part["row"], "offset": offset, "is_record": true, "record": np.where(record >= 0, offset[np.maximum(record, 0)], -1)})

    places = index.select("file", "block", "row", "size", "head", "stated").groupBy("file").applyInPandas(chain, "file string, row long, offset long, is_record boolean, record long")
    placed = written(index.join(places, ["file", "row"]), "archive_records")
    records = placed.where("is_record").select("file", "offset", *columns, F.col("stated").alias("payload_bytes"), "payload_digest", "head")
    return records.join(_joined_payloads(spark, path, placed), ["file", "offset"], "left").select(
        "file", "offset", *columns, "payload_bytes", F.coalesce("payload_digest", "joined_digest").alias("payload_digest"))


def _joined_payloads(spark: SparkSession, path: str, placed: DataFrame) -> DataFrame:
    """Digests of payloads that hold magic lines: their segments, found again by content, joined in order."""
    split = placed.where(F.col("is_record") & F.col("payload_digest").isNull()).select("file", F.col("offset").alias("record"), F.col("head").alias("first_head"), F.col("stated").alias("length"))
    parts = placed.select("file", "record", "offset", "content", "size").join(split, ["file", "record"])
    wanted = written(parts, "split_payloads")
    texts = _segments(spark, path).select(F.xxhash64("value").alias("content"), F.octet_length("value").cast("long").alias("size"), F.col("value").cast("binary").alias("part"))
    texts = texts.join(wanted.select("content", "size").distinct(), ["content", "size"], "left_semi").dropDuplicates(["content", "size"])
    ordered = F.sort_array(F.collect_list(F.struct("offset", "part")))
    magic = F.lit(MAGIC).cast("binary")
    joined = F.aggregate("parts", F.lit(b"").cast("binary"), lambda done, p: F.concat(done, p["part"], magic))
    payload = F.substring(joined, F.col("first_head") + 5, F.col("length").cast("int"))
    grouped = wanted.join(texts, ["content", "size"]).groupBy("file", "record", "first_head", "length").agg(ordered.alias("parts"))
    return grouped.select("file", F.col("record").alias("offset"), F.sha2(payload, 256).alias("joined_digest"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all `pages` as WARC archives, read them back, and list each page's record and payload."""
    path = new_run_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    number = lambda name: F.regexp_extract(name, "<urn:page:(-?[0-9]+)>", 1).cast("long")
    records = written(read_records(spark, path).withColumns({"page_id": number("record_id"), "refers_to": F.when(F.col("refers_to").isNotNull(), number("refers_to"))}), "archived_pages")
    # A revisit stores no payload; its length and digest are those of the response it names.
    responses = records.where("record_type = 'response'").select(F.col("page_id").alias("named"), F.col("payload_bytes").alias("named_bytes"), F.col("payload_digest").alias("named_digest"))
    revisits = records.where("record_type = 'revisit'").join(responses, F.col("refers_to") == F.col("named")).select("page_id", F.col("named_bytes").alias("payload_bytes"), F.col("named_digest").alias("payload_digest"), "record_type", "refers_to")
    return records.where("record_type = 'response'").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").unionByName(revisits)
