"""Toxicity by two Kneser-Ney models of words, one per class.

Both models read whole words byte by byte, each byte after up to six others of its word. Each discounts its own counts and
backs off to one distribution that the classes share, built from continuation counts over
all labelled documents; so a rare or inflected insult is judged by the stem it shares with
others, and a word that neither class knows speaks for neither. A word is evidence when its
toxic log-likelihood exceeds the ordinary one clearly. A document's score rests on the sum
of that evidence, normalised by its length in words. A logistic fit on documents that the
models did not count turns it into a probability.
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

ORDER = 7
BACKOFF_ORDERS = (5, 3, 1)
DISCOUNT = 0.75
CLASS_DISCOUNT = 2.0
TELLING_RATIO = 2.5
CALIBRATION_ROWS = 20_000
CONTEXT_MARK = 1 << 60
HELD_GRAMS = 1 << 21

_FOLDED = np.arange(256, dtype=np.int64)
_FOLDED[:128] = [ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)]


@dataclass
class ToxicityModel:
    """All sequences in order, their log-likelihood ratios, and the logistic weights."""

    grams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray


def _sequences(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every byte, the last ORDER bytes of its word up to it, as one integer; -1 between words."""
    folded = _FOLDED[data]
    inside = folded != 32
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = offsets[:-1][offsets[:-1] < len(data)]
    begins[at] = inside[at]
    place = np.arange(len(data))
    place -= np.maximum.accumulate(np.where(begins, place, 0))
    keys = folded.copy()
    for back in range(1, ORDER):
        keys[back:] |= np.where(place[back:] >= back, folded[:-back] << (8 * back), 0)
    keys[~inside] = -1
    return keys


def _count_sequences(labelled: DataFrame) -> DataFrame:
    """Counts of every sequence in toxic and in ordinary documents."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)]
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
            for first, data, offsets in text_slices(batch.column("text")):
                keys = _sequences(data, offsets)
                of_toxic = np.repeat(toxic[first : first + len(offsets) - 1], np.diff(offsets))
                parts = [np.unique(keys[of_toxic & (keys >= 0)], return_counts=True), np.unique(keys[~of_toxic & (keys >= 0)], return_counts=True)]
                keys, at = np.unique(np.concatenate([held[0], parts[0][0], parts[1][0]]), return_inverse=True)
                sums = [np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)]
                n, m = len(held[0]), len(held[0]) + len(parts[0][0])
                for side in (0, 1):
                    sums[side][at[:n]] += held[side + 1]
                sums[0][at[n:m]] += parts[0][1]
                sums[1][at[m:]] += parts[1][1]
                held = [keys, *sums]
                if len(keys) > HELD_GRAMS:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], names=["gram", "toxic_n", "ordinary_n"])
                    held = [x[:0] for x in held]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], names=["gram", "toxic_n", "ordinary_n"])

    rows = labelled.select("text", "toxic").mapInArrow(counts, "gram long, toxic_n long, ordinary_n long")
    return rows.groupBy("gram").agg(F.sum("toxic_n").alias("toxic_n"), F.sum("ordinary_n").alias("ordinary_n"))


def _suffix(gram: Column, order: int) -> Column:
    return gram.bitwiseAND(F.lit((1 << (8 * order)) - 1))


def _shared_backoff(grams: DataFrame) -> DataFrame:
    """Kneser-Ney probability of a byte after four others, from how many contexts it continues."""
    lower: DataFrame | None = None
    for order in sorted(BACKOFF_ORDERS):
        counts = grams.groupBy(_suffix(F.col("gram"), order).alias("tail")).agg(F.count("*").alias("n"))
        same = Window.partitionBy(F.shiftright("tail", 8))
        counts = counts.withColumns({"total": F.sum("n").over(same), "kinds": F.count("*").over(same)})
        if lower is None:
            below, rows = F.lit(1 / 256), counts
        else:
            rows = counts.join(lower.select(F.col("tail").alias("shorter"), F.col("p").alias("below")), _suffix(F.col("tail"), shorter) == F.col("shorter"))
            below = F.col("below")
        shorter = order
        lower = rows.select("tail", ((F.col("n") - DISCOUNT + DISCOUNT * F.col("kinds") * below) / F.col("total")).alias("p"))
    return lower


def _log_ratios(grams: DataFrame) -> DataFrame:
    """Log of toxic over ordinary probability for seen sequences, and for unseen ones by context."""
    same = Window.partitionBy("context")
    sides = {}
    for side in ("toxic", "ordinary"):
        sides[f"{side}_total"] = F.sum(f"{side}_n").over(same)
        sides[f"{side}_taken"] = F.sum(F.least(f"{side}_n", F.lit(CLASS_DISCOUNT))).over(same)
    rows = grams.withColumn("context", F.shiftright("gram", 8)).withColumns(sides)
    backoff = _shared_backoff(grams)
    rows = rows.join(backoff, _suffix(F.col("gram"), max(BACKOFF_ORDERS)) == F.col("tail"))

    def left_over(side: str) -> Column:
        return F.when(F.col(f"{side}_total") > 0, F.col(f"{side}_taken") / F.col(f"{side}_total")).otherwise(1.0)

    def probability(side: str) -> Column:
        own = F.when(F.col(f"{side}_total") > 0, F.greatest(F.col(f"{side}_n") - CLASS_DISCOUNT, F.lit(0.0)) / F.col(f"{side}_total")).otherwise(0.0)
        return own + left_over(side) * F.col("p")

    both = F.col("toxic_n") + F.col("ordinary_n")
    seen = rows.select("gram", F.ln(probability("toxic") / probability("ordinary")).alias("ratio"), both.alias("n"))
    contexts = rows.groupBy((F.col("context") + CONTEXT_MARK).alias("gram")).agg(F.first(F.ln(left_over("toxic") / left_over("ordinary"))).alias("ratio"), F.sum(both).alias("n"))
    return seen.unionByName(contexts)


def _table(ratios: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Every sequence, sorted, and its ratio. Grows with the number of distinct sequences, 12 bytes each."""
    rows = ratios.select("gram", F.col("ratio").cast("float").alias("ratio")).toArrow()
    grams, values = rows["gram"].to_numpy(), rows["ratio"].to_numpy()
    order = np.argsort(grams)
    return grams[order], values[order]


def _look_up(keys: np.ndarray, grams: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ratio of each key, 0 where it is unknown, and whether it is known."""
    if not len(grams):
        return np.zeros(len(keys)), np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(grams, keys), len(grams) - 1)
    known = grams[at] == keys
    return np.where(known, ratios[at], 0.0), known


def _features(data: np.ndarray, offsets: np.ndarray, grams: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Per text: summed log-likelihood ratios of telling words, over the number of words and over its root."""
    keys = _sequences(data, offsets)
    distinct, at = np.unique(keys, return_inverse=True)
    each, known = _look_up(distinct, grams, ratios)
    unseen = np.flatnonzero(~known & (distinct >= 0))
    each[unseen] = _look_up((distinct[unseen] >> 8) + CONTEXT_MARK, grams, ratios)[0]
    each = each[at]
    begins = np.flatnonzero((keys >= 0) & (keys < 256))
    if not len(begins):
        return np.zeros((len(offsets) - 1, 2))
    words = np.add.reduceat(each, begins)
    bounds = np.searchsorted(begins, offsets)
    evidence = np.diff(np.concatenate([[0.0], np.cumsum(np.where(words > TELLING_RATIO, words, 0.0))])[bounds])
    count = np.maximum(np.diff(bounds), 1)
    return np.column_stack([evidence / count * 10, evidence / np.sqrt(count)])


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a slightly penalised logistic regression, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-2] * (x.shape[1] - 1) + [1e-6])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-6:
            break
    return w


def _apply(docs: DataFrame, grams: np.ndarray, ratios: np.ndarray) -> DataFrame:
    """Add `by_words` and `by_root` to doc_id and the other columns given; `text` is dropped."""
    model = docs.sparkSession.sparkContext.broadcast((grams, ratios))
    others = [f for f in docs.schema.fields if f.name != "text"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "by_words double, by_root double"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_features(data, offsets, *model.value) for _, data, offsets in text_slices(batch.column("text"))]
            found = np.concatenate(parts) if parts else np.zeros((0, 2))
            columns = [batch.column(f.name) for f in others]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())], names=[*(f.name for f in others), "by_words", "by_root"])

    return docs.mapInArrow(rows, schema)


def train(labelled: DataFrame) -> ToxicityModel:
    """Learn from rows of doc_id, text and toxic (0 or 1); rows without a label are left out.

    Sequences are counted in four of five documents, all of them; the logistic weights
    come from the fifth, at most about CALIBRATION_ROWS of them. With one class only, or no
    labelled row at all, the model knows nothing toxic and gives low scores.
    """
    rows = labelled.where(F.col("toxic").isNotNull()).select("doc_id", "text", "toxic")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(5))
    grams, ratios = _table(_log_ratios(written(_count_sequences(rows.where(part != 0)), "toxicity_sequences")))
    others = rows.where(part == 0)
    share = min(1.0, CALIBRATION_ROWS / max(1, others.count()))
    sample = others.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20)) < int(share * (1 << 20)))
    seen = _apply(sample.select("text", F.col("toxic").cast("int").alias("toxic")), grams, ratios).toPandas()
    if seen["toxic"].nunique() < 2:
        return ToxicityModel(grams, ratios, np.array([1.0, 1.0, -3.0]))
    return ToxicityModel(grams, ratios, _logistic(seen[["by_words", "by_root"]].to_numpy(), seen["toxic"].to_numpy()))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1) and predicted (1 from 0.5 up).

    Null and empty texts hold no evidence and get the score of an ordinary short text.
    Repeated rows are scored alike; an empty table gives no rows.
    """
    a, b, c = model.weights.tolist()
    found = _apply(docs.select("doc_id", "text"), model.grams, model.ratios)
    odds = F.lit(a) * F.col("by_words") + F.lit(b) * F.col("by_root") + F.lit(c)
    scored = found.select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def held_out(doc_id: Column) -> Column:
    """Documents that training never sees: one in five, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labelled documents outside the held-out fifth, then score all documents."""
    # Labels grow with the documents, so both sides are dealt out by id at every size.
    known = docs.select("doc_id", "text").where(~held_out(F.col("doc_id"))).join(labels.select("doc_id", "toxic").hint("merge"), "doc_id")
    return score(docs, train(known)).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all `documents` for toxicity, learned from `labels`."""
    return scored_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
