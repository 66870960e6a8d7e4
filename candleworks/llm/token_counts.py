"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A long text is cut into chunks that overlap, and the chunks go to different tasks. The
tokenizer splits a text into words from left to right and looks only forward, so once a word
begins at the same place in two overlapping chunks, both split all that follows alike. The
counts are spliced at the first such place. It is proven only outside the last characters of
a chunk, where a special token could be cut off. Texts whose chunks share no such place in an
overlap, say in a long run without white space, are encoded again with wider overlaps, up to
the whole text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import reduce
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

from candleworks.llm.storage import written
from candleworks.llm.text_bytes import text_slices

CHUNK = 1 << 15
OVERLAP = 256
WIDENING = 16
TOKEN_LIMIT = 512
COUNTED = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("text", pa.string())])
CHUNKS = "row long, chunk int, n_tokens long, head array<int>, before_head array<int>, tail array<int>, before_tail array<int>"


def _tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(definition)


def overlap_guard(definition: str) -> int | None:
    """Characters at a chunk's end where no boundary is proven; None if texts can't be cut at all.

    Only byte-level splitting without normalisation is known to look no further back than the
    word it stands in.
    """
    parts = json.loads(definition)
    split, added = parts.get("pre_tokenizer") or {}, parts.get("added_tokens") or []
    forward = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    if not forward or parts.get("normalizer") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        return None
    return max([1, *(len(t["content"]) for t in added)])


def _count_short(definition: str, longest: int | None):
    """Count texts up to `longest` characters; longer ones are passed on with their text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for batch in batches:
            column = batch.column("text")
            for first, _, offsets in text_slices(column):
                n = len(offsets) - 1
                texts = [t or "" for t in column.slice(first, n).to_pylist()]
                whole = [longest is None or len(t) <= longest for t in texts]
                found = iter(tokenizer.encode_batch_fast([t for t, w in zip(texts, whole) if w], add_special_tokens=False))
                sizes = [len(next(found)) if w else None for w in whole]
                left = [None if w else t for t, w in zip(texts, whole)]
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(first, n), batch.column("doc_id").slice(first, n), pa.array(offsets[1:] - offsets[:-1]), pa.array(sizes, pa.int64()), pa.array(left, pa.string())], schema=COUNTED)

    return count


def _cut(chunk: int, overlap: int):
    """Overlapping chunks of each text, one row each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist()):
                n = max(1, -(-(len(text) - overlap) // chunk))
                for k in range(n):
                    end = len(text) if k == n - 1 else (k + 1) * chunk + overlap
                    yield pa.RecordBatch.from_pydict({"row": [row], "chunk": pa.array([k], pa.int32()), "last": [k == n - 1], "piece": [text[k * chunk : end]]})

    return cut


def word_boundaries(tokenizer: Tokenizer, text: str) -> tuple[int, list[tuple[int, int]]]:
    """The number of tokens, and where words begin: (character, tokens before it)."""
    encoding = tokenizer.encode(text, add_special_tokens=False)
    words = encoding.word_ids
    places = [(begin, k) for k, (begin, _) in enumerate(encoding.offsets) if k == 0 or words[k] is None or words[k] != words[k - 1]]
    return len(words), places


def _encode_chunks(definition: str, chunk: int, overlap: int, guard: int):
    """Count each chunk's tokens and list the word boundaries in the parts it shares with its neighbours."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
        for batch in batches:
            for r in batch.to_pylist():
                total, places = word_boundaries(tokenizer, r["piece"])
                head = [p for p in places if r["chunk"] and p[0] < overlap]
                tail = [(at - chunk, k) for at, k in places if not r["last"] and chunk <= at <= chunk + overlap - guard]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["row"]]), pa.array([r["chunk"]], pa.int32()), pa.array([total]), *(pa.array([[p[i] for p in part]], pa.list_(pa.int32())) for part in (head, tail) for i in (0, 1))],
                    names=["row", "chunk", "n_tokens", "head", "before_head", "tail", "before_tail"])

    return encode


def _spliced(chunks: DataFrame) -> DataFrame:
    """Tokens per text, counting each chunk from one common boundary to the next; null where one is missing."""
    order = Window.partitionBy("row").orderBy("chunk")
    shared = chunks.withColumn("next_head", F.lead("head").over(order))
    shared = shared.withColumn("meeting", F.array_min(F.array_intersect("tail", "next_head")))
    shared = shared.withColumn("entry", F.lag("meeting").over(order))
    at = lambda places, counts, place: F.get(F.col(counts), F.array_position(F.col(places), F.col(place)).cast("int") - 1)
    end = F.when(F.col("next_head").isNull(), F.col("n_tokens")).otherwise(at("tail", "before_tail", "meeting"))
    begin = F.when(F.col("chunk") == 0, F.lit(0)).otherwise(at("head", "before_head", "entry"))
    counted = shared.select("row", (end - begin).alias("n")).groupBy("row").agg(F.sum("n").alias("n"), F.count_if(F.col("n").isNull()).alias("missing"))
    return counted.select("row", F.when(F.col("missing") == 0, F.col("n")).alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_file: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Count the tokens of every whole text: doc_id, n_bytes (UTF-8) and n_tokens.

    `docs` needs doc_id and text; other columns are not read. Counts are those of the
    `tokenizers` library for the whole text, without added special tokens. A null text counts
    as empty; repeated rows are counted each; an empty table gives no rows. Texts of more than
    `chunk` + `overlap` characters are encoded in chunks, spread over tasks, unless the
    tokenizer normalises texts or splits them by what came before; then they are encoded whole.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    guard = overlap_guard(definition)
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text"))
    longest = None if guard is None else chunk + overlap
    counted = written(numbered.mapInArrow(_count_short(definition, longest), "row long, doc_id long, n_bytes long, n_tokens long, text string"), "token_counts")
    short = counted.where(F.col("text").isNull()).select("doc_id", "n_bytes", "n_tokens")
    long = counted.where(F.col("text").isNotNull())
    texts, done = long.select("row", "text"), []
    while guard is not None:
        pieces = texts.mapInArrow(_cut(chunk, overlap), "row long, chunk int, last boolean, piece string").repartition("row", "chunk")
        sizes = written(_spliced(pieces.mapInArrow(_encode_chunks(definition, chunk, overlap, guard), CHUNKS)), "spliced_counts")
        done.append(sizes.where(F.col("n_tokens").isNotNull()))
        unaligned = sizes.where(F.col("n_tokens").isNull()).select("row")
        if unaligned.isEmpty():
            break
        texts = texts.join(unaligned, "row", "left_semi")
        overlap *= WIDENING
        chunk = max(chunk, 2 * overlap)
    if not done:
        return short
    spliced = long.select("row", "doc_id", "n_bytes").join(reduce(DataFrame.unionByName, done), "row")
    return short.unionByName(spliced.select("doc_id", "n_bytes", "n_tokens"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of all `documents` and mark those over 512."""
    counts = count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
