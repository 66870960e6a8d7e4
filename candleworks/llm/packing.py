"""Packing documents into fixed windows with a controlled mixture of sources.

Each source is a queue of tokens served in quanta, as in deficit round-robin: a source
earns credit in every window by its share of the mixture, is served one quantum when its
credit is due, and carries the rest over. The k-th quantum of a source falls due at time
(k + 1/2) / share, and quanta go out in that order. So the number of tokens served before
any quantum is a sum over the sources, found without a sort and without running through
the windows before it: any task can place its own documents, and credit carries across
windows and partitions alike.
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

from candleworks.llm.storage import written
from candleworks.llm.text_bytes import text_slices
from candleworks.llm.token_ids import encoder

WINDOW = 2048
QUANTUM = 256
MAX_QUEUES = 1000
SHARE_UNITS = 1 << 20
PIECES = "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _token_rows(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Token ids of each document, and its place among this task's tokens of the same source."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(definition).encode, TaskContext.get().partitionId()
        served: dict[str | None, int] = {}
        for batch in batches:
            names = batch.column("source").to_pylist()
            for first, data, offsets in text_slices(batch.column("text")):
                ids, bounds = encode(data, offsets, end_id)
                counts, n, places = np.diff(bounds), len(bounds) - 1, []
                for name, count in zip(names[first : first + n], counts.tolist()):
                    places.append(served.get(name, 0))
                    served[name] = places[-1] + count
                ids = pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([task] * n, pa.int32()), batch.column("doc_id")[first : first + n], batch.column("source")[first : first + n], pa.array(places, pa.int64()), pa.array(counts), ids.cast(pa.binary())],
                    names=["task", "doc_id", "source", "place", "n_tokens", "ids"],
                )

    columns = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text"))
    return columns.mapInArrow(rows, "task int, doc_id long, source string, place long, n_tokens long, ids binary")


def served_before(queue: np.ndarray, quantum_no: np.ndarray, shares: np.ndarray, totals: np.ndarray, quantum: int) -> np.ndarray:
    """Tokens of all sources that go out before the given quanta; exact in 64-bit integers."""
    due = 2 * quantum_no + 1
    before = np.zeros(len(queue), dtype=np.int64)
    for other, (share, total) in enumerate(zip(shares.tolist(), totals.tolist())):
        reach = (due * share - (other >= queue)) // shares[queue]  # equal times: the queue with the lower number first
        before += np.minimum((reach + 1) // 2 * quantum, total)
    return before


def _cut(batch: pa.RecordBatch, shares: np.ndarray, totals: np.ndarray, quantum: int, window: int) -> pa.RecordBatch:
    """Cut documents at the bounds of quanta and windows and place the pieces."""
    column = lambda name: batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64)
    queue, place, size = column("queue"), column("place"), column("n_tokens")
    lowest, highest = place // quantum, (place + size - 1) // quantum
    doc = np.repeat(np.arange(len(size)), highest - lowest + 1)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(highest - lowest + 1) - (highest - lowest + 1), highest - lowest + 1) + lowest[doc]
    first = np.maximum(place[doc], number * quantum)
    last = np.minimum((place + size)[doc], (number + 1) * quantum)
    at = served_before(queue[doc], number, shares, totals, quantum) + first - number * quantum
    # One more cut where a quantum runs over the end of its window; a quantum is no longer than a window.
    room = np.minimum(last - first, window - at % window)
    over = np.flatnonzero(room < last - first)
    begin = np.concatenate([first, (first + room)[over]])
    length = np.concatenate([room, (last - first - room)[over]])
    at, doc = np.concatenate([at, (at + room)[over]]), np.concatenate([doc, doc[over]])
    order = np.lexsort((begin, doc))
    begin, length, at, doc = begin[order], length[order], at[order], doc[order]
    # Neighbouring pieces that landed side by side in one window are one piece.
    joined = np.zeros(len(doc), dtype=bool)
    joined[1:] = (doc[1:] == doc[:-1]) & (at[1:] == (at + length)[:-1]) & (at[1:] // window == at[:-1] // window)
    heads = np.flatnonzero(~joined)
    length = np.add.reduceat(length, heads) if len(heads) else length
    begin, at, doc = (begin - place[doc])[heads], at[heads], doc[heads]
    ids = batch.column("ids").cast(pa.large_binary())
    bounds = np.frombuffer(ids.buffers()[1], dtype=np.int64)[ids.offset :]
    data = np.frombuffer(ids.buffers()[2] or b"", dtype=np.uint8)
    # The pieces of a document follow each other without gaps, so its bytes serve as they are.
    ends = np.append(bounds[doc] + begin * 4, bounds[len(size)])
    pieces = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").take(pa.array(doc)), batch.column("source").take(pa.array(doc)), pa.array(begin), pa.array(length), pa.array(size[doc]), pa.array(at // window), pa.array(at % window), pieces.cast(pa.binary())],
        names=["doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
    )


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 1, mixture: dict[str | None, float] | None = None,
         window: int = WINDOW, quantum: int = QUANTUM) -> DataFrame:
    """Pack all documents into windows of `window` tokens; one row per piece.

    `docs` needs `doc_id`, `source` and `text`; other columns are not read. `mixture` gives
    sources their weights; by default each source gets its share of the corpus, so all last
    to the end. Sources without a weight share the least one. When a source runs out, the
    others go on by their weights. In every run of windows a source's tokens differ from its
    share by less than a quantum per source. Only the last window can be short.

    A null text gives its end id alone; a null source is a queue of its own; repeated rows
    are packed as often as they occur; an empty table gives no rows. The largest 1,000
    sources have queues of their own and all others share one, which bounds the table of
    queues that every task gets; no token is left out.

    Returns doc_id, source, start (ids of the document before the piece), length, doc_tokens,
    sequence_id, offset (place in the window) and ids (little-endian unsigned 32-bit).
    """
    if not 0 < quantum <= window:
        raise ValueError("a quantum must be between 1 token and a window")
    tokens = written(_token_rows(docs, Path(tokenizer_file).read_text(encoding="utf-8"), end_id), "packing_tokens", row_group_bytes=16 << 20)
    by_task = tokens.groupBy("task", "source").agg(F.sum("n_tokens").alias("size"))
    largest = by_task.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.desc("size"), "source").limit(MAX_QUEUES).collect()
    if not largest:
        return docs.sparkSession.createDataFrame([], PIECES)
    spark = docs.sparkSession
    queues = spark.createDataFrame([(r["source"], k) for k, r in enumerate(largest)], "name string, queue int")
    numbered = by_task.join(F.broadcast(queues), F.col("source").eqNullSafe(F.col("name")), "left").select("task", "source", "size", F.coalesce("queue", F.lit(len(largest))).alias("queue"))
    before = Window.partitionBy("queue").orderBy("task", "source").rowsBetween(Window.unboundedPreceding, -1)
    starts = written(numbered.select(F.col("task").alias("in_task"), F.col("source").alias("of_source"), "queue", "size", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("queue_start")), "packing_queues")
    sizes = {r["queue"]: r["size"] for r in starts.groupBy("queue").agg(F.sum("size").alias("size")).collect()}
    totals = np.array([sizes[k] for k in sorted(sizes)], dtype=np.int64)
    weights = totals.astype(float)
    if mixture:
        least = min(w for w in mixture.values() if w > 0)
        weights = np.array([mixture.get(r["source"], least) for r in largest] + [least] * (len(totals) - len(largest)), dtype=float)
    shares = np.maximum(1, np.round(weights / weights.sum() * SHARE_UNITS)).astype(np.int64)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _cut(batch, shares, totals, quantum, window)

    placed = tokens.join(starts, (F.col("task") == F.col("in_task")) & F.col("source").eqNullSafe(F.col("of_source")))
    return placed.select("doc_id", "source", "queue", (F.col("queue_start") + F.col("place")).alias("place"), "n_tokens", "ids").mapInArrow(pieces, PIECES)


def sequences(pieces: DataFrame) -> DataFrame:
    """Join packed pieces into training windows: sequence_id, n_tokens and ids, one row per window."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts")).select(
        "sequence_id", "n_tokens", F.aggregate(F.col("parts.ids"), F.lit(b"").cast("binary"), lambda a, b: F.concat(a, b)).alias("ids"))


def piece_digests(docs: DataFrame) -> DataFrame:
    """Pack documents by source shares and give each piece's place and checksum."""
    packed = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack `documents` into windows of 2,048 tokens that each mix the sources by their shares."""
    return piece_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
