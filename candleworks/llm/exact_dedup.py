"""Exact deduplication through an index of live text digests behind cuckoo filters.

The index has one row per shard of digests: its stored entries (digest, the row that stays,
number of copies) in buckets, and a cuckoo filter over them. The filter answers most
questions about new digests without touching the entries; a hit is verified against the
entries of its bucket, so a chance hit never merges two texts. Digests can be inserted and
deleted at any time. When the filter overflows, it is built anew at twice the size from the
stored keys. Text is compared by its SHA-256 and never moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 4
MAX_KICKS = 200
INDEX = "shard int, buckets int, filter binary, entries array<struct<digest: binary, keep_id: long, copies: long>>"


class CuckooFilter:
    """One-byte fingerprints in buckets of four; each key has two buckets it may lie in."""

    def __init__(self, buckets: int = 64, table: bytes | None = None):
        self.buckets = buckets
        self.table = bytearray(table if table is not None else buckets * SLOTS)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = digest[8] or 1
        first = int.from_bytes(digest[9:16], "little") & (self.buckets - 1)
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & (self.buckets - 1)

    def __contains__(self, digest: bytes) -> bool:
        mark, a, b = self._places(digest)
        return self.table.find(mark, a * SLOTS, a * SLOTS + SLOTS) >= 0 or self.table.find(mark, b * SLOTS, b * SLOTS + SLOTS) >= 0

    def insert(self, digest: bytes) -> bool:
        """False when no place was found: the filter is full and must be rebuilt."""
        mark, bucket, other = self._places(digest)
        for kick in range(MAX_KICKS):
            for b in (bucket, other):
                free = self.table.find(0, b * SLOTS, b * SLOTS + SLOTS)
                if free >= 0:
                    self.table[free] = mark
                    return True
            at = other * SLOTS + kick % SLOTS
            mark, self.table[at] = self.table[at], mark
            bucket = other = self._other(other, mark)
        return False

    def delete(self, digest: bytes) -> None:
        mark, a, b = self._places(digest)
        for bucket in (a, b):
            at = self.table.find(mark, bucket * SLOTS, bucket * SLOTS + SLOTS)
            if at >= 0:
                self.table[at] = 0
                return


class DigestShard:
    """One shard of the index: verified entries behind a filter."""

    def __init__(self, buckets: int = 64, table: bytes | None = None, entries: list[dict] | None = None):
        self.filter = CuckooFilter(buckets, table)
        self.entries = {e["digest"]: (e["keep_id"], e["copies"]) for e in entries or []}

    def __contains__(self, digest: bytes) -> bool:
        return digest in self.filter and digest in self.entries

    def insert(self, digest: bytes, doc_id: int, copies: int = 1) -> None:
        """Add rows of a text; the largest id stays."""
        if digest in self:
            kept, before = self.entries[digest]
            self.entries[digest] = (max(kept, doc_id), before + copies)
            return
        self.entries[digest] = (doc_id, copies)
        if not self.filter.insert(digest):
            self._resize()

    def delete(self, digest: bytes) -> None:
        """Forget a text; unknown digests change nothing."""
        if digest in self:
            del self.entries[digest]
            self.filter.delete(digest)

    def _resize(self) -> None:
        buckets = self.filter.buckets
        while True:
            buckets *= 2
            self.filter = CuckooFilter(buckets)
            if all(map(self.filter.insert, self.entries)):
                return

    def row(self, shard: int) -> dict:
        entries = [{"digest": d, "keep_id": k, "copies": n} for d, (k, n) in self.entries.items()]
        return {"shard": shard, "buckets": self.filter.buckets, "filter": bytes(self.filter.table), "entries": entries}


_ENTRY = pa.struct([("digest", pa.binary()), ("keep_id", pa.int64()), ("copies", pa.int64())])
_INDEX = pa.schema([("shard", pa.int32()), ("buckets", pa.int32()), ("filter", pa.binary()), ("entries", pa.list_(_ENTRY))])


def digests(docs: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 of each whole text; null counts as empty."""
    return docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))


def _folded(inserted: DataFrame) -> DataFrame:
    """Fold copies within each batch of rows, so that a text with many copies moves a few times only."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.Table.from_batches([batch]).group_by("text_sha256").aggregate([("doc_id", "max"), ("doc_id", "count")]).select(["text_sha256", "doc_id_max", "doc_id_count"]).to_batches()

    return inserted.select("text_sha256", F.col("doc_id").cast("long")).mapInArrow(rows, "text_sha256 string, doc_id_max long, doc_id_count long")


def update_index(spark: SparkSession, index: DataFrame | None, inserted: DataFrame, deleted: DataFrame | None = None, shards: int | None = None) -> DataFrame:
    """Apply changes to an index and return the new one; deletions come before insertions.

    `inserted` has doc_id and text_sha256, `deleted` has text_sha256. A new index gets as many
    shards as the session has shuffle partitions; an updated one keeps its number, which must
    then be given. A shard is held by one task and moved once per update.
    """
    n = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    digest = F.unhex("text_sha256")
    shard = F.pmod(F.conv(F.substring("text_sha256", 1, 8), 16, 10).cast("long"), F.lit(n)).cast("int")
    none = F.lit(None)
    columns = ["shard", "step", "digest", "doc_id", "copies", "buckets", "filter", "entries"]
    stored = (none.cast("int").alias("buckets"), none.cast("binary").alias("filter"), none.cast("array<struct<digest: binary, keep_id: long, copies: long>>").alias("entries"))
    changes = _folded(inserted).select(shard.alias("shard"), F.lit(2).alias("step"), digest.alias("digest"), F.col("doc_id_max").alias("doc_id"), F.col("doc_id_count").alias("copies"), *stored)
    if deleted is not None:
        changes = changes.unionByName(deleted.select(shard.alias("shard"), F.lit(1).alias("step"), digest.alias("digest"), none.cast("long").alias("doc_id"), none.cast("long").alias("copies"), *stored))
    if index is not None:
        changes = changes.unionByName(index.select("shard", F.lit(0).alias("step"), none.cast("binary").alias("digest"), none.cast("long").alias("doc_id"), none.cast("long").alias("copies"), "buckets", "filter", "entries"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns)))
        for number, changes in groupby(rows, key=lambda row: row[0]):
            held = DigestShard()
            for _, step, digest, doc_id, copies, buckets, table, entries in changes:
                if step == 0:
                    held = DigestShard(buckets, table, entries)
                elif step == 1:
                    held.delete(digest)
                else:
                    held.insert(digest, doc_id, copies)
            yield pa.RecordBatch.from_pylist([held.row(number)], schema=_INDEX)

    return changes.select(columns).repartition(n, "shard").sortWithinPartitions("shard", "step").mapInArrow(apply, INDEX)


def deduplicate(docs: DataFrame) -> DataFrame:
    """Mark copies among documents: doc_id, keep_id, group_size, kept, text_sha256; one row per document.

    `docs` needs doc_id and text. Texts are equal when identical without any change, null and
    empty alike. Of equal texts the row with the largest doc_id stays. An empty table gives
    no rows.
    """
    found = digests(docs)
    index = update_index(docs.sparkSession, None, found)
    entries = index.select(F.explode("entries").alias("e")).select(F.lower(F.hex("e.digest")).alias("digest"), F.col("e.keep_id").alias("keep_id"), F.col("e.copies").alias("group_size"))
    return found.join(entries, F.col("text_sha256") == F.col("digest")).select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact copies among all `documents`."""
    return deduplicate(spark.read.parquet(f"{data_dir}/documents.parquet"))
