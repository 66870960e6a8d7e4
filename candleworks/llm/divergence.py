"""How far the sources of a language differ in their words.

Each source is a distribution over the language's kept terms, in parts of a thousand
million. All ordered pairs of sources are compared in a cube: a task owns two blocks of
sources and one block of terms, gets the slices of both blocks, and sums the divergence over
its terms; the sums are then added along the terms. A source's counts are copied once per
block of sources, never once per source. Terms that neither source of a pair has count with
their smoothed share, so they are added by number. All arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candleworks.llm.storage import written
from candleworks.llm.terms import LETTERS, count_terms

UNIT = 1_000_000_000
MIN_DOCUMENTS = 3
GROUP_BLOCK = 32
TERM_BLOCK = 1 << 14
TOP_TERMS = 200


def term_totals(docs: DataFrame) -> DataFrame:
    """Occurrences (n) and documents (df) per lang, source and term, plus an empty term per lang and source."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], names=["lang", "source"]).to_pylist()
            for part in count_terms(batch.column("text"), LETTERS):
                numbers: dict[tuple[str, str], int] = {}
                group = np.array([numbers.setdefault((p["lang"], p["source"]), len(numbers)) for p in pairs[part.first : part.first + part.n_texts]], dtype=np.int64)
                size = max(1, len(part.terms))
                keys, place, df = np.unique(group[part.text] * size + part.term, return_inverse=True, return_counts=True)
                n = np.zeros(len(keys), dtype=np.int64)
                np.add.at(n, place, part.count)
                owner = np.concatenate([keys // size, np.arange(len(numbers))])
                langs, sources = (pa.array([name[k] for name in numbers], pa.string()).take(pa.array(owner)) for k in (0, 1))
                terms = pa.concat_arrays([part.terms.take(pa.array(keys % size)), pa.array([""] * len(numbers), pa.string())])
                none = np.zeros(len(numbers), dtype=np.int64)
                yield pa.RecordBatch.from_arrays([langs, sources, terms, pa.array(np.append(n, none)), pa.array(np.append(df, none).astype(np.int64))], names=["lang", "source", "term", "n", "df"])

    named = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), "text")
    counted = named.mapInArrow(totals, "lang string, source string, term string, n long, df long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("df").alias("df"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share in parts of UNIT; wide decimals hold the product, whatever the counts."""
    scaled = (count + 1).cast("decimal(19,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.when(terms > 0, F.call_function("div", scaled, (total + terms).cast("decimal(19,0)")) + 1).otherwise(F.lit(1).cast("long"))


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    gap = p - q
    return gap * gap // q


def _cell(group_block: int):
    """Partial divergences of one cell: all pairs between its two blocks of sources, over its terms."""

    def compare(key: tuple, cell: pa.Table) -> pa.Table:
        lang, low, high = (k.as_py() for k in key[:3])
        number, term, share = (cell.column(c).to_numpy() for c in ("number", "term_id", "p"))
        group_rows = np.flatnonzero(term < 0)
        group_rows = group_rows[np.argsort(number[group_rows])]
        groups, rest = number[group_rows], share[group_rows]
        names = cell.column("source").take(pa.array(group_rows)).to_pylist()
        n_terms = cell.column("block_terms")[int(group_rows[0])].as_py()
        has = term >= 0
        ids, at = np.unique(term[has], return_inverse=True)
        shares = np.repeat(rest[:, None], len(ids) + 1, axis=1)  # the last column stands for each term that none has
        shares[np.searchsorted(groups, number[has]), at] = share[has]
        times = np.ones(len(ids) + 1, dtype=np.int64)
        times[-1] = n_terms - len(ids)
        first, second = np.flatnonzero(groups // group_block == low), np.flatnonzero(groups // group_block == high)
        source, item, value = [], [], []
        for a in first:
            there = (_divergence(shares[a], shares[second]) * times).sum(axis=1).tolist()
            back = (_divergence(shares[second], shares[a]) * times).sum(axis=1).tolist() if low != high else []
            others = [names[b] for b in second]
            source += [names[a]] * len(others) + others[: len(back)]
            item += others + [names[a]] * len(back)
            value += there + back
        return pa.table({"lang": pa.array([lang] * len(value), pa.string()), "source": pa.array(source, pa.string()), "item": pa.array(item, pa.string()), "value": pa.array(value, pa.int64())})

    return compare


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS,
                      group_block: int = GROUP_BLOCK, term_block: int = TERM_BLOCK) -> DataFrame:
    """Divergence of every source from every other of its language, and the terms that set it apart.

    `docs` needs lang, source and text; other columns are not read. Nulls count as empty.
    Terms are runs of letters; a language keeps those in at least `min_documents` of its
    documents. With p and q the shares of a term in two distributions, its divergence is
    (p - q)**2 / q rounded down. Rows with part `pair` compare a source with each other one
    (item), summed over all kept terms; rows with part `term` name the `top_terms` terms that
    a source uses more than its language, by divergence from it. A source without terms is
    compared by its smoothed shares; a language without kept terms gives pairs of value 0.
    Repeated rows count as often as they occur. An empty table gives no rows.

    Returns lang, source, part, item, value and rank (from 1 per source and part).
    """
    totals = written(term_totals(docs), "term_totals")
    known = totals.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("df").alias("df"))
    kept = written(known.where(F.col("df") >= min_documents).select("lang", "term", "lang_n", F.monotonically_increasing_id().alias("term_id")), "kept_terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    counts = written(totals.join(kept, ["lang", "term"]), "kept_term_counts")
    sums = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = totals.where("term = ''").select("lang", "source").join(sums, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = written(groups.withColumn("number", number).withColumn("groups", F.count("*").over(Window.partitionBy("lang"))), "term_groups")

    shares = counts.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))
    own = shares.withColumn("q", _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).where("p > q")
    own = own.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    ranking = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    own = own.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= top_terms)

    term_blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") / term_block)).cast("int")
    in_block = F.pmod(F.col("term_id"), term_blocks).cast("int")
    sizes = kept.join(langs.select("lang", "terms"), "lang").groupBy("lang", in_block.alias("k")).agg(F.count("*").alias("block_terms"))
    entries = shares.select("lang", "groups", "number", in_block.alias("k"), "term_id", "p", F.lit(None).cast("string").alias("source"), F.lit(None).cast("long").alias("block_terms"))
    blank = groups.select("lang", "groups", "number", "source", F.explode(F.sequence(F.lit(0), term_blocks - 1)).alias("k"), F.lit(-1).cast("long").alias("term_id"), _share(F.lit(0), F.col("total"), F.col("terms")).alias("p"))
    blank = blank.join(sizes, ["lang", "k"], "left").na.fill(0, ["block_terms"])
    block = F.floor(F.col("number") / group_block).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.floor((F.col("groups") - 1) / group_block).cast("int")))
    slices = entries.unionByName(blank).select("lang", "number", "k", "term_id", "p", "source", "block_terms", block.alias("block"), other.alias("other"))
    cells = slices.select("lang", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "k", "number", "term_id", "p", "source", "block_terms")
    partial = cells.groupBy("lang", "low", "high", "k").applyInArrow(_cell(group_block), "lang string, source string, item string, value long")
    pairs = partial.where("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(ranking))
    return pairs.unionByName(own)


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the wording of all sources of `documents`, language by language."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
