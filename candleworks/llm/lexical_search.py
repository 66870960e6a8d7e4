"""Ranked search for long word queries over an inverted index.

The index is a table of shards; each row holds a term's postings in one shard of documents.
A shard is searched in two steps. Short lists are summed term by term into accumulators. Those
then act as one more list with a known bound, beside the long lists, and documents are visited
in ascending order: where the bounds can't reach the k-th best score so far, whole ranges of
documents and the rest of the long lists are skipped. Scores are integers, so the result is
the same whatever the shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candleworks.llm.storage import written
from candleworks.llm.terms import LETTERS_AND_DIGITS, count_terms

SHARD_BYTES = 1 << 25
QUERY_BLOCK = 256
RANGE = 4096
SHORT_SHARE = 8  # lists with at most 1/8 of a shard's documents are summed first
TOP = 20
POSTINGS = "shard long, term string, n_docs long, n_terms long, max_count long, docs binary, counts binary, doc_ids array<long>"
_ARROW = pa.schema([("shard", pa.int64()), ("term", pa.string()), ("n_docs", pa.int64()), ("n_terms", pa.int64()), ("max_count", pa.int64()), ("docs", pa.binary()), ("counts", pa.binary()), ("doc_ids", pa.list_(pa.int64()))])


class _Shard:
    """Term counts of a run of documents, turned into postings when it is full."""

    def __init__(self) -> None:
        self.ids: list[int | None] = []
        self.terms: list[pa.Array] = []
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.n_terms = self.n_bytes = 0

    def add(self, part, ids: list[int | None], n_bytes: int) -> None:
        self.parts.append((part.text + len(self.ids), part.term + self.n_terms, part.count))
        self.terms.append(part.terms)
        self.ids += ids
        self.n_terms += len(part.terms)
        self.n_bytes += n_bytes

    def postings(self, shard: int) -> Iterator[pa.RecordBatch]:
        """One row per term, then a row with an empty term for the documents' ids and lengths."""
        names = pa.concat_arrays(self.terms).dictionary_encode()
        doc, term, count = (np.concatenate([p[i] for p in self.parts]) for i in range(3))
        term = names.indices.to_numpy()[term] if len(term) else term
        lengths = np.bincount(doc, weights=count, minlength=len(self.ids)).astype("<u4")
        order = np.argsort(term, kind="stable")
        heads = np.searchsorted(term[order], np.arange(len(names.dictionary) + 1))
        doc, count = doc[order].astype("<u4"), count[order].astype("<u4")
        size = np.diff(heads)
        for low in range(0, len(size), 1 << 16):
            high = min(len(size), low + (1 << 16))
            part, ends = slice(heads[low], heads[high]), (heads[low : high + 1] - heads[low]).astype(np.int32) * 4
            lists = [pa.Array.from_buffers(pa.binary(), high - low, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(v[part]))]) for v in (doc, count)]
            top = np.maximum.reduceat(count[part], ends[:-1] // 4).astype(np.int64)
            total = np.add.reduceat(count[part].astype(np.int64), ends[:-1] // 4)
            yield pa.RecordBatch.from_arrays([pa.array([shard] * (high - low)), names.dictionary.slice(low, high - low), pa.array(size[low:high]), pa.array(total), pa.array(top), *lists, pa.nulls(high - low, pa.list_(pa.int64()))], schema=_ARROW)
        row = {"shard": shard, "term": "", "n_docs": int((lengths > 0).sum()), "n_terms": int(lengths.sum(dtype=np.int64)), "max_count": 0, "docs": None, "counts": lengths.tobytes(), "doc_ids": self.ids}
        yield pa.RecordBatch.from_pylist([row], schema=_ARROW)


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Inverted index of all texts, in shards of about `shard_bytes` of text."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = TaskContext.get().partitionId() << 32, _Shard()
        for batch in batches:
            ids, sizes = batch.column("doc_id").to_pylist(), np.asarray(batch.column("n_bytes"))
            for part in count_terms(batch.column("text"), LETTERS_AND_DIGITS):
                last = part.first + part.n_texts
                held.add(part, ids[part.first : last], int(sizes[part.first : last].sum()))
                if held.n_bytes >= shard_bytes:
                    yield from held.postings(number)
                    number, held = number + 1, _Shard()
        if held.ids:
            yield from held.postings(number)

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))
    return written(columns.mapInArrow(shards, POSTINGS), "inverted_index")


def query_terms(items: DataFrame) -> DataFrame:
    """The terms of every query with their occurrences; queries are numbered, also if ids repeat."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in count_terms(batch.column("text"), LETTERS_AND_DIGITS):
                rows = pa.array(part.text + part.first)
                yield pa.RecordBatch.from_arrays([batch.column("item").take(rows), batch.column("item_id").take(rows), part.terms.take(pa.array(part.term)), pa.array(part.count.astype(np.int64))], names=["item", "item_id", "term", "times"])

    item_id = items.schema["item_id"].dataType.simpleString()
    return items.select(F.monotonically_increasing_id().alias("item"), "item_id", "text").mapInArrow(terms, f"item long, item_id {item_id}, term string, times long")


def contribution(count: np.ndarray, damping: np.ndarray | int) -> np.ndarray:
    """What one occurrence-weighted term adds, in parts of a million; grows with the count."""
    return 1_000_000_000 * count // (1000 * count + 12 * damping)


def best_documents(lists: list[tuple[int, int, np.ndarray, np.ndarray]], damping: np.ndarray, doc_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best documents of a shard and their scores, equal scores by ascending id.

    `lists` holds (factor, largest count, documents, counts) per query term; `damping` each
    document's length factor.
    """
    n, least = len(damping), int(damping.min(initial=0))
    bound = lambda entry: entry[0] * int(contribution(np.int64(entry[1]), least))
    gathered = np.zeros(n, dtype=np.int64)
    long = []
    for entry in lists:
        factor, _, docs, counts = entry
        if len(docs) * SHORT_SHARE <= n:
            gathered[docs] += factor * contribution(counts.astype(np.int64), damping[docs])
        else:
            long.append(entry)
    long.sort(key=bound, reverse=True)
    rest = [sum(map(bound, long[i:])) for i in range(len(long) + 1)]
    # Sums over the short lists are scores already reached, so the k-th of them is a first threshold.
    needed = max(1, int(np.partition(gathered, -k)[-k])) if n >= k else 1
    found, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for low in range(0, n, RANGE):
        reached = gathered[low : low + RANGE]
        if int(reached.max()) + rest[0] < needed:
            continue
        docs = np.flatnonzero(reached + rest[0] >= needed) + low
        score = gathered[docs]
        for i, (factor, _, listed, counts) in enumerate(long):
            at = np.searchsorted(listed, docs)
            hit = np.flatnonzero(listed[np.minimum(at, len(listed) - 1)] == docs)
            score[hit] += factor * contribution(counts[at[hit]].astype(np.int64), damping[docs[hit]])
            alive = score + rest[i + 1] >= needed
            docs, score = docs[alive], score[alive]
        found, scores = np.concatenate([found, docs]), np.concatenate([scores, score])
        order = np.lexsort((doc_ids[found], -scores))[:k]
        found, scores = found[order], scores[order]
        if len(scores) == k:
            needed = max(needed, int(scores[-1]))
    return found, scores


def _search(n_docs: int, n_terms: int, k: int):
    """Search one shard for one block of queries."""

    def search(cell: pa.Table) -> pa.Table:
        queries: dict[int, list[tuple[int, int, np.ndarray, np.ndarray]]] = {}
        for r in cell.drop_columns(["doc_ids"]).to_pylist():
            if r["term"] == "":
                lengths = np.frombuffer(r["counts"], "<u4").astype(np.int64)
                continue
            docs, counts = np.frombuffer(r["docs"], "<u4"), np.frombuffer(r["counts"], "<u4")
            for query in r["items"]:
                queries.setdefault(query["item"], []).append((r["weight"] * query["times"], r["max_count"], docs, counts))
        ids = next(c for c in cell.column("doc_ids").combine_chunks().to_pylist() if c is not None)
        order = np.array([np.iinfo(np.int64).max if i is None else i for i in ids], dtype=np.int64)
        damping = 75 + 25 * lengths * n_docs // max(1, n_terms)
        out: dict[str, list] = {"item": [], "doc_id": [], "score": []}
        for item, lists in queries.items():
            found, scores = best_documents(lists, damping, order, k)
            out["item"] += [item] * len(found)
            out["doc_id"] += [ids[d] for d in found.tolist()]
            out["score"] += scores.tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    return search


def ranked_search(docs: DataFrame, items: DataFrame, k: int = TOP, shard_bytes: int = SHARD_BYTES, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The `k` best documents for every query: item_id, rank, doc_id, score.

    `docs` needs doc_id and text, `items` item_id and text; other columns are not read. Terms
    are runs of letters and digits. Rare terms weigh more, repeats within a document count
    less and less, and long documents are damped. Equal scores are ranked by ascending doc_id,
    a null one last. Null and empty texts match nothing; repeated documents and repeated
    queries are ranked each on its own. Without a shared term, or with an empty table, a query has no rows.
    """
    index = build_index(docs, shard_bytes)
    terms = written(query_terms(items), "query_terms")
    totals = index.where("term = ''").agg(F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
    n_docs, n_terms = totals["docs"] or 0, totals["terms"] or 0
    asked = terms.select("term").distinct()
    spread = index.join(asked, "term", "left_semi").groupBy("term").agg(F.sum("n_docs").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1))).cast("long").alias("weight")
    # Queries are numbered without gaps within a task, so a block holds `query_block` of them at most.
    block = F.expr(f"item div {query_block}").alias("block")
    wanted = terms.groupBy(block, "term").agg(F.collect_list(F.struct("item", "times")).alias("items")).join(spread.select("term", weight), "term")
    lengths = terms.select(F.lit("").alias("term"), block).distinct().select("term", "block", F.lit(None).cast("array<struct<item:long,times:long>>").alias("items"), F.lit(None).cast("long").alias("weight"))
    cells = index.drop("n_docs", "n_terms").join(wanted.unionByName(lengths), "term")
    found = cells.groupBy("shard", "block").applyInArrow(_search(n_docs, n_terms, k), "item long, doc_id long, score long")
    ranking = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k)
    names = terms.select("item", "item_id").distinct()
    return ranked.join(names, "item").select("item_id", F.col("rank").cast("int"), "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each `benchmark` item best."""
    return ranked_search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
