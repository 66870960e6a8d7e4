"""Language identification with a string kernel and Nystrom landmarks.

Two texts are alike by the share of byte n-grams (one to three bytes, lower-cased) that
both contain, however often: the normalised blended-spectrum presence kernel. A bounded
set of landmark documents spans the model; kernel ridge regression, one language against
the rest, is fitted on a bounded sample seen through its kernel values with the landmarks.
N-grams are hashed into a fixed number of columns, so that scoring a batch of texts is a
product of its presence matrix with one fixed matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candleworks.llm.storage import written
from candleworks.llm.text_bytes import text_slices

COLUMNS = 1 << 15
ORDERS = (1, 2, 3)
LANDMARKS_PER_LANGUAGE = 48
SAMPLE_PER_LANGUAGE = 1000
RIDGE = 1e-3
TEXTS_AT_ONCE = 128
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


@dataclass
class LanguageModel:
    """One column of weights per language over the hashed n-grams, and each language's offset."""

    languages: list[str]
    weights: np.ndarray
    offsets: np.ndarray


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which hashed n-grams each text contains, scaled to unit length: texts x COLUMNS."""
    found = np.zeros((len(offsets) - 1, COLUMNS), dtype=bool)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    lowered = _LOWER[data]
    grams = np.zeros(len(data), dtype=np.uint32)
    for order in range(1, max(ORDERS) + 1):
        size = len(data) - order + 1
        if size <= 0:
            break
        grams = grams[:size] * np.uint32(257) + lowered[order - 1 :] + np.uint32(1)
        whole = text[:size] == text[order - 1 :]
        if order in ORDERS:
            found[text[:size][whole], (grams[whole] * np.uint32(2654435761)) >> np.uint32(17)] = True
    rows = found.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def _batches(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, data, offsets in text_slices(texts):
        for k in range(0, len(offsets) - 1, TEXTS_AT_ONCE):
            part = offsets[k : k + TEXTS_AT_ONCE + 1]
            yield presence(data[part[0] : part[-1]], part - part[0])


def _sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """The first documents of each language by a hash of their ids, as many of each.

    Ids are ranked without their texts, and each task passes on its first ones only, so no
    task reads a whole language. The chosen ids are written first, so the planner knows how
    few they are and picks their texts without moving the others.
    """
    place = F.xxhash64("doc_id", F.lit(7))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("place", "doc_id"))
    ranked = labelled.select("lang", "doc_id", place.alias("place")).withColumn("rank", first).where(F.col("rank") <= per_language)
    chosen = written(ranked.groupBy(F.col("doc_id").alias("chosen_id"), F.col("lang").alias("of")).agg(F.min("rank").alias("rank")), "language_sample")
    return labelled.join(chosen, (F.col("doc_id") == F.col("chosen_id")) & (F.col("lang") == F.col("of"))).select("lang", "rank", "text")


def train(labelled: DataFrame, landmarks: int = LANDMARKS_PER_LANGUAGE, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows of doc_id, text and lang; rows without an id, a language or a letter are left out.

    At most `sample` documents of each language are used, and the first `landmarks` of them
    are landmarks. Without any labelled row the model knows no language.
    """
    rows = labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text"))).select("doc_id", "text", "lang")
    chosen = _sample(rows, sample)
    spark = labelled.sparkSession

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.packbits(row > 0).tobytes() for rows in _batches(batch.column("text")) for row in rows]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("rank"), pa.array(packed, pa.binary())], names=["lang", "rank", "grams"])

    found = chosen.mapInArrow(features, "lang string, rank int, grams binary").toArrow().sort_by([("rank", "ascending"), ("lang", "ascending")])
    names = sorted(set(found["lang"].to_pylist()))
    if not names:
        return LanguageModel([], np.zeros((COLUMNS, 0), np.float32), np.zeros(0, np.float32))

    def unpacked(grams: list[bytes]) -> np.ndarray:
        rows = np.unpackbits(np.frombuffer(b"".join(grams), dtype=np.uint8).reshape(len(grams), -1), axis=1).astype(np.float32)
        return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))

    grams, ranks = found["grams"].to_pylist(), found["rank"].to_numpy()
    marks = unpacked([g for g, r in zip(grams, ranks) if r <= landmarks])
    kernel = np.concatenate([unpacked(grams[k : k + 256]) @ marks.T for k in range(0, len(grams), 256)]).astype(np.float64)
    wanted = (np.array(found["lang"].to_pylist())[:, None] == np.array(names)[None, :]).astype(float)
    middle = wanted.mean(axis=0)
    within = (marks @ marks.T).astype(np.float64)
    # Ridge regression in the space that the landmarks span (the Nystrom approximation of the kernel).
    left = kernel.T @ kernel + RIDGE * len(kernel) * within + 1e-6 * np.eye(len(marks))
    duals = np.linalg.solve(left, kernel.T @ (wanted - middle))
    return LanguageModel(names, (marks.T @ duals).astype(np.float32), middle.astype(np.float32))


def has_letter(text: Column) -> Column:
    """Whether a text holds a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text: doc_id, lang_pred and score (0 to 1).

    Texts that are null or hold no letter get `und` and score 0, and so does every text when
    the model knows no language. Repeated rows are predicted alike; ties go to the language
    that comes first in the alphabet; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            parts = [r @ known.weights + known.offsets for r in _batches(batch.column("text"))]
            if not parts:
                continue
            each = np.clip(np.concatenate(parts), 0, 1)
            best = each.argmax(axis=1)
            share = each[np.arange(len(each)), best] / np.maximum(each.sum(axis=1), 1e-6)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("readable"), pa.array(known.languages).take(pa.array(best)), pa.array(share.astype(np.float64))], names=["doc_id", "readable", "best", "share"])

    texts = docs.select("doc_id", "text", has_letter(F.col("text")).alias("readable"))
    if not model.languages:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(rows, f"doc_id {kind}, readable boolean, best string, share double")
    return found.select("doc_id", F.when(F.col("readable"), F.col("best")).otherwise(UNKNOWN).alias("lang_pred"), F.when(F.col("readable"), F.col("share")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all `documents`; a third of them, by a checksum of the id, is never learned from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = predict(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
