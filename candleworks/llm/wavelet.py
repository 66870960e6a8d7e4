"""Token corpora as wavelet matrices: compressed shards that answer access, rank and select.

A corpus is a Parquet folder. Each file is one shard, holding a run of documents in
ascending `doc_id` order as rows of about a million tokens ("blocks"). A block stores its
token ids as bit planes, highest bit first; each plane's bits are in the order left by
stably sorting on the planes above it. With counts of ones kept every 512 bits, a plane
gives rank in constant time, so one token is read, a token is counted, and its n-th
occurrence is found, without decoding the block. Spark's commit protocol writes the
shards, so a retried task leaves no half-written or repeated shard.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candleworks.llm.text_bytes import text_slices
from candleworks.llm.token_ids import encoder
from candleworks.session import new_run_dir

BLOCK_TOKENS = 1 << 20
RANK_BITS = 512
SCHEMA = (
    "shard int, first_token long, n_tokens long, doc_ids array<long>, doc_ends array<long>, "
    "zeros array<long>, planes array<binary>, ones_before array<binary>"
)


class WaveletMatrix:
    """Rank and select over one block's token ids."""

    def __init__(self, n: int, zeros: list[int], planes: list[bytes], ones_before: list[bytes]):
        self.n, self.zeros, self.planes, self.ones_before = n, zeros, planes, ones_before
        self._bits = [np.frombuffer(p, dtype=np.uint8) for p in planes]
        self._ones = [np.frombuffer(o, dtype=np.uint32) for o in ones_before]

    @classmethod
    def build(cls, ids: np.ndarray, width: int) -> WaveletMatrix:
        """Split ids below 2**width into planes."""
        zeros, planes, ones_before = [], [], []
        rest = ids.astype(np.uint16 if width <= 16 else np.uint32)
        for shift in range(width - 1, -1, -1):
            ones = (rest & rest.dtype.type(1 << shift)).astype(bool)
            packed = np.packbits(ones)
            padded = np.zeros(-(-len(packed) // 64) * 64, dtype=np.uint8)
            padded[: len(packed)] = packed
            counts = np.bitwise_count(padded).reshape(-1, 64).sum(axis=1, dtype=np.int64)
            planes.append(packed.tobytes())
            ones_before.append(np.concatenate([[0], np.cumsum(counts)]).astype(np.uint32).tobytes())
            low = np.compress(~ones, rest)  # much faster than indexing by a mask
            zeros.append(len(low))
            rest = np.concatenate([low, np.compress(ones, rest)])
        return cls(len(ids), zeros, planes, ones_before)

    def _rank1(self, plane: int, at: int) -> int:
        """Ones among the first `at` bits of a plane."""
        group = at // RANK_BITS
        part = self._bits[plane][group * 64 : at // 8 + 1]
        count = int(self._ones[plane][group])
        whole = at // 8 - group * 64
        count += int(np.bitwise_count(part[:whole]).sum())
        return count + (int(part[whole]) >> (8 - at % 8)).bit_count() if at % 8 else count

    def access(self, at: int) -> int:
        """The token id at a position."""
        value = 0
        for k in range(len(self.planes)):
            bit = int(self._bits[k][at // 8]) >> (7 - at % 8) & 1
            ones = self._rank1(k, at)
            at = self.zeros[k] + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _span(self, token: int, end: int) -> tuple[int, int]:
        first, width = 0, len(self.planes)
        for k in range(width):
            a, b = self._rank1(k, first), self._rank1(k, end)
            if token >> (width - 1 - k) & 1:
                first, end = self.zeros[k] + a, self.zeros[k] + b
            else:
                first, end = first - a, end - b
        return first, end

    def rank(self, token: int, end: int | None = None) -> int:
        """How often a token occurs before position `end` (in the whole block by default)."""
        if token >> len(self.planes):
            return 0
        first, last = self._span(token, self.n if end is None else end)
        return last - first

    def select(self, token: int, nth: int) -> int:
        """Position of the nth occurrence of a token, counted from 0."""
        if not 0 <= nth < self.rank(token):
            raise IndexError(nth)
        at = self._span(token, self.n)[0] + nth
        for k in range(len(self.planes) - 1, -1, -1):
            one = at >= self.zeros[k]
            want, low, high = at - self.zeros[k] * one, 0, self.n
            while low < high:  # the first position with more than `want` such bits up to it
                mid = (low + high) // 2
                ones = self._rank1(k, mid + 1)
                low, high = (low, mid) if (ones if one else mid + 1 - ones) > want else (mid + 1, high)
            at = low
        return at

    def decode(self) -> np.ndarray:
        """All token ids in order."""
        values = np.zeros(self.n, dtype=np.uint32)
        for shift, (zeros, bits) in enumerate(zip(reversed(self.zeros), reversed(self._bits))):
            ones = np.unpackbits(bits, count=self.n).view(bool)
            values[zeros:] |= np.uint32(1 << shift)
            above = np.empty_like(values)
            above[np.flatnonzero(~ones)] = values[:zeros]
            above[np.flatnonzero(ones)] = values[zeros:]
            values = above
        return values


def write_corpus(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2, block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode whole texts and write them as wavelet-matrix shards in ascending doc_id order.

    `docs` needs `doc_id` and `text`; other columns are not read. A null text counts as
    empty and gives the end id alone. Rows that share a doc_id are kept as they are, side by
    side; null ids come first. A document never spans two blocks, so a block is as long as
    `block_tokens` plus one document at most. An empty table gives a corpus without rows.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    width = max(int(end_id), encoder(definition)._tokenizer.get_vocab_size() - 1).bit_length()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = encoder(definition).encode, TaskContext.get().partitionId()
        first, held, doc_ids, ends = 0, [], [], [0]

        def block() -> pa.RecordBatch:
            ids = np.concatenate(held)
            m = WaveletMatrix.build(ids, width)
            row = {"shard": shard, "first_token": first, "n_tokens": len(ids), "doc_ids": doc_ids, "doc_ends": ends[1:], "zeros": m.zeros, "planes": m.planes, "ones_before": m.ones_before}
            return pa.RecordBatch.from_pylist([row], schema=_ARROW)

        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for start, data, offsets in text_slices(batch.column("text")):
                ids, bounds = encode(data, offsets, end_id)
                for k in range(len(bounds) - 1):
                    held.append(ids[bounds[k] : bounds[k + 1]])
                    doc_ids.append(names[start + k])
                    ends.append(ends[-1] + len(held[-1]))
                    if ends[-1] >= block_tokens:
                        yield block()
                        first += ends[-1]
                        held, doc_ids, ends = [], [], [0]
        if held:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, SCHEMA).write.option("compression", "zstd").parquet(path)


_ARROW = pa.schema([
    ("shard", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int64())), ("zeros", pa.list_(pa.int64())),
    ("planes", pa.list_(pa.binary())), ("ones_before", pa.list_(pa.binary())),
])


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[dict, WaveletMatrix]]:
    for k in range(batch.num_rows):
        row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
        yield row, WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ones_before"])


def _shard_starts(corpus: DataFrame) -> DataFrame:
    """Tokens before each shard; one row per shard, from two narrow columns of the files."""
    sizes = corpus.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shard_start"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus back: doc_id, start (tokens before it in the corpus), n_tokens, ids.

    `ids` holds the token ids as little-endian unsigned 32-bit integers.
    """
    corpus = spark.read.schema(SCHEMA).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, matrix in _matrices(batch):
                ends = np.array(row["doc_ends"], dtype=np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                data = pa.py_buffer(matrix.decode().astype("<u4").tobytes())
                offsets = pa.py_buffer(np.append(starts, row["n_tokens"]).astype(np.int64) * 4)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["shard"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["first_token"] + starts), pa.array(ends - starts),
                        pa.Array.from_buffers(pa.large_binary(), len(ends), [None, offsets, data]).cast(pa.binary()),
                    ],
                    names=["shard", "doc_id", "place", "n_tokens", "ids"],
                )

    found = corpus.mapInArrow(documents, "shard int, doc_id long, place long, n_tokens long, ids binary")
    return found.join(_shard_starts(corpus), "shard").select("doc_id", (F.col("shard_start") + F.col("place")).alias("start"), "n_tokens", "ids")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of a token: doc_id and position in the document, by rank and select alone."""
    corpus = spark.read.schema(SCHEMA).parquet(path)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, matrix in _matrices(batch):
                at = np.array([matrix.select(token, k) for k in range(matrix.rank(token))], dtype=np.int64)
                ends = np.array([0, *row["doc_ends"]], dtype=np.int64)
                doc = np.searchsorted(ends, at, side="right") - 1
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array([row["doc_ids"][d] for d in doc], pa.int64()), "position": pa.array(at - ends[doc])})

    return corpus.mapInArrow(places, "doc_id long, position long")


def count_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """How often a token occurs in the corpus, counted on the bit planes: one row with `n`."""
    corpus = spark.read.schema(SCHEMA).parquet(path)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": pa.array([m.rank(token) for _, m in _matrices(batch)], pa.int64())})

    return corpus.mapInArrow(counts, "n long").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))


def corpus_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write `documents` as a wavelet-matrix corpus, read it back, and list each document's place and checksum."""
    path = new_run_dir(spark, "wavelet_corpus")
    write_corpus(spark.read.parquet(f"{data_dir}/documents.parquet"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
