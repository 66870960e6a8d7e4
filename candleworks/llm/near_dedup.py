"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of half keys are drawn from each document's word shingles, each half
key joining the minima of four hash functions. A table's key pairs one half key of either
collection, so 12 half keys a side give 144 tables of eight minima each for 96 minima in
all, where separate tables would take 1,152. At a similarity of 0.85 two texts meet in
at least one table with a probability of 0.9997; lower thresholds take more half keys to keep
that probability, 17 a side at 0.8. A document linked to several others is
missed only if it misses them all.

Documents whose half keys nobody shares can meet no one and leave early. In each bucket the
document that shares most keys overall stands as the pivot, and the others are compared with
it and, in blocks, with each other, on their full shingle sets. Where several blocks of a
pivot are not connected by then, documents outside the pivot's group are compared with all
blocks, so every two documents of a bucket end up compared or in one group. Pairs of a bucket
are never listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm.shingles import common_count, mix, shingle_sets
from candleworks.llm.storage import perhaps_among, written
from candleworks.llm.text_bytes import text_slices

MEETING = 0.9997
MINIMA = 4
PERCENT = 85
BLOCK = 256
SAMPLE = 64

_ODD = np.uint64(0x9E3779B97F4A7C15)


def keys_a_side(percent: int) -> int:
    """Half keys of either collection with which texts at the threshold meet with a probability of MEETING."""
    if percent >= 100:
        return 1
    return math.ceil(math.log(1 - math.sqrt(MEETING)) / math.log(1 - (percent / 100) ** MINIMA))


def half_keys(sets: np.ndarray, bounds: np.ndarray, count: int) -> np.ndarray:
    """Both collections of half keys for each non-empty set: one row per set."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    keys = np.zeros((2 * count, len(starts)), dtype=np.uint64)
    seeds = mix(np.arange(1, 2 * count * MINIMA + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    if len(starts):
        for k, seed in enumerate(seeds):
            hashed = (sets ^ seed) * _ODD
            hashed ^= hashed >> np.uint64(32)
            keys[k // MINIMA] = mix(keys[k // MINIMA] * _ODD + np.minimum.reduceat(hashed, starts))
    return keys.T


def _signatures(docs: DataFrame, count: int) -> DataFrame:
    """doc_id, the size and a 128-bit digest of its shingle set, and its half keys."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                sets, bounds = shingle_sets(data, offsets)
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                digest = np.zeros((len(sizes), 2), dtype=np.uint64)
                if len(full):
                    digest[full, 0] = np.add.reduceat(mix(sets), bounds[:-1][full])
                    digest[full, 1] = np.bitwise_xor.reduceat(mix(sets + _ODD), bounds[:-1][full])
                ends = np.concatenate([[0], np.cumsum((sizes > 0) * 2 * count)]).astype(np.int32)
                keys = pa.ListArray.from_arrays(pa.array(ends), pa.array(half_keys(sets, bounds, count).ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first : first + len(sizes)], pa.array(sizes), pa.array(digest[:, 0].copy().view(np.int64)), pa.array(digest[:, 1].copy().view(np.int64)), keys],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "half_keys"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, n_shingles long, set_a long, set_b long, half_keys array<long>")


def _candidates(distinct: DataFrame, count: int) -> DataFrame:
    """(pivot, doc_id) pairs of documents that meet in a table."""
    halves = distinct.select("doc_id", F.posexplode("half_keys").alias("at", "half"))
    shared = halves.groupBy("at", "half").agg(F.count("*").alias("n")).where("n > 1")
    met = halves.join(shared, ["at", "half"])
    pair = F.struct("at", "half")
    left, right = F.col("at") < count, F.col("at") >= count
    met = met.groupBy("doc_id").agg(F.collect_list(F.when(left, pair)).alias("left"), F.collect_list(F.when(right, pair)).alias("right"), F.sum(F.log2("n")).alias("shares"))
    tables = met.select("doc_id", "shares", F.explode("left").alias("l"), "right").select("doc_id", "shares", "l", F.explode("right").alias("r"))
    tables = written(tables.select("doc_id", "shares", F.xxhash64("l.at", "l.half", "r.at", "r.half").alias("key")), "near_tables")
    pivots = tables.groupBy("key").agg(F.max(F.struct("shares", "doc_id")).alias("most"), F.count("*").alias("n")).where("n > 1")
    pairs = tables.join(pivots.select("key", F.col("most.doc_id").alias("pivot")), "key")
    return pairs.where("pivot != doc_id").select("pivot", "doc_id").distinct()


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    small, large = sorted((len(a), len(b)))
    if 100 * small < percent * large:
        return False
    common = common_count(a, b)
    return 100 * common >= percent * (small + large - common)


def _block_links(ids: list[int], sets: list[np.ndarray], places: list[int], groups: list[int], percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever is connected between the two places of a block, or within its only one.

    Documents of one group count as connected already. Those of the first place are compared first.
    """
    group, links = np.array(groups), []
    place = np.array(places)
    within = len(set(places)) == 1
    # The smallest hashes of both are a fair sample; far below the threshold there's no need for all.
    sizes = np.array([min(len(s), SAMPLE) for s in sets])
    lowest = np.zeros((len(sets), SAMPLE), dtype=np.uint64)
    for k, hashes in enumerate(sets):
        lowest[k, : sizes[k]] = hashes[:SAMPLE]
    filled = np.arange(SAMPLE) < sizes[:, None]
    for a in range(len(ids)):
        others = np.flatnonzero((group[a + 1 :] != group[a]) & (within | (place[a + 1 :] != place[a]))) + a + 1
        if not len(others) or not sizes[a]:
            continue
        own = lowest[a, : sizes[a]]
        at = np.minimum(np.searchsorted(own, lowest[others]), len(own) - 1)
        common = ((own[at] == lowest[others]) & filled[others]).sum(axis=1)
        for b in others[2 * common >= np.minimum(sizes[a], sizes[others])].tolist():
            if group[a] != group[b] and _alike(sets[a], sets[b], percent):
                links.append((ids[a], ids[b]))
                group[group == group[b]] = group[a]
    return links


def _compare(docs: DataFrame, wanted: DataFrame, percent: int) -> DataFrame:
    """Links within each block of `wanted`: pivot, block, place, member and the group it is known to be in."""
    near = perhaps_among(docs.select(F.col("doc_id").cast("long"), "text"), wanted.select("member"))
    rows = near.join(wanted, F.col("doc_id") == F.col("member"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ids, sets, places, groups = None, [], [], [], []

        def found() -> pa.RecordBatch:
            pairs = _block_links(ids, sets, places, groups, percent) if ids else []
            return pa.RecordBatch.from_arrays([pa.array([p[0] for p in pairs], pa.int64()), pa.array([p[1] for p in pairs], pa.int64())], names=["a", "b"])

        for batch in batches:
            keys = list(zip(batch.column("pivot").to_pylist(), batch.column("block").to_pylist()))
            names, sides, known = (batch.column(c).to_pylist() for c in ("doc_id", "place", "known"))
            for first, data, offsets in text_slices(batch.column("text")):
                shingles, bounds = shingle_sets(data, offsets)
                for k in range(len(bounds) - 1):
                    if keys[first + k] != held:
                        yield found()
                        held, ids, sets, places, groups = keys[first + k], [], [], [], []
                    ids.append(names[first + k])
                    sets.append(shingles[bounds[k] : bounds[k + 1]].copy())
                    places.append(sides[first + k])
                    groups.append(known[first + k])
        yield found()

    ordered = rows.select("pivot", "block", "place", "doc_id", "known", "text").repartition("pivot", "block").sortWithinPartitions("pivot", "block", "place", "doc_id")
    return ordered.mapInArrow(links, "a long, b long")


def _links(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Confirm candidates on full sets. A pivot with many partners is served in blocks, each with its own copy of the pivot."""
    pairs = written(pairs, "near_pairs")
    blocks = pairs.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = pairs.join(blocks, "pivot").select("pivot", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"), F.col("doc_id").alias("member"))
    heads = blocks.select("pivot", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.col("pivot").alias("member"))
    wanted = members.unionByName(heads).select("pivot", "block", F.lit(0).alias("place"), "member", F.col("member").alias("known"))
    links = written(_compare(docs, written(wanted, "near_blocks"), percent), "near_links")
    large = written(pairs.join(blocks.where("blocks > 1").select("pivot"), "pivot"), "near_large")
    if large.isEmpty():
        return links
    groups = components(links)
    across = written(_across_blocks(large, groups), "near_across")
    return groups.select(F.col("doc_id").alias("a"), F.col("component_id").alias("b")).unionByName(_compare(docs, across, percent))


def _across_blocks(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Blocks that bring together every two partners of a pivot that are in different groups.

    Partners in the pivot's own group need no comparison with each other. The others are
    dealt into blocks that meet each other, themselves and every block of the pivot's group.
    """
    of_pivot = groups.select(F.col("doc_id").alias("pivot"), F.col("component_id").alias("pivot_group"))
    of_member = groups.select("doc_id", F.col("component_id").alias("member_group"))
    rows = pairs.join(of_pivot, "pivot", "left").join(of_member, "doc_id", "left")
    rows = rows.select("pivot", F.col("doc_id").alias("member"), F.coalesce("member_group", "doc_id").alias("known"), F.coalesce("pivot_group", "pivot").alias("pivot_group"))
    rows = rows.withColumn("apart", F.col("known") != F.col("pivot_group"))
    counts = rows.groupBy("pivot").agg(F.ceil(F.count_if("apart") / BLOCK).alias("outer"), F.ceil(F.count_if(~F.col("apart")) / BLOCK).alias("inner")).where("outer > 0")
    rows = rows.join(counts, "pivot").withColumn("own", F.pmod(F.xxhash64("member", F.lit(1)), F.when(F.col("apart"), F.col("outer")).otherwise(F.col("inner"))))
    # A block is named by its first place, always one of the outer ones, and its second place.
    count = F.col("outer") + F.col("inner")
    first = F.transform(F.sequence(F.col("own"), count - 1), lambda k: F.struct((F.col("own") * count + k).alias("block"), F.lit(0).alias("place")))
    last = F.when(F.col("own") > 0, F.transform(F.sequence(F.lit(0).cast("long"), F.col("own") - 1), lambda k: F.struct((k * count + F.col("own")).alias("block"), F.lit(1).alias("place")))).otherwise(F.array())
    inner = F.transform(F.sequence(F.lit(0).cast("long"), F.col("outer") - 1), lambda k: F.struct((k * count + F.col("outer") + F.col("own")).alias("block"), F.lit(1).alias("place")))
    rows = rows.withColumn("meets", F.when(F.col("apart"), F.concat(first, last)).otherwise(inner))
    return rows.select("pivot", F.explode("meets").alias("at"), "member", "known").select("pivot", "at.block", "at.place", "member", "known")


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): doc_id and component_id, the smallest id reachable.

    Alternates two steps until nothing changes: larger neighbours link to a document's smallest
    neighbour, then smaller ones do. Chains shorten by half each time; every round is written,
    so a lost executor costs one round. Documents without links don't appear.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "component_links")
    state = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))
        state = mark
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        large = written(large, "component_links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
        edges = written(small.where("a != b").distinct(), "component_links")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents whose sets of five-word shingles share `percent` of their union.

    `docs` needs doc_id and text; other columns are not read. Words are separated by ASCII
    white space, with A-Z lowered; a text of fewer than five words has one shingle. Null and
    blank texts have none and are linked with nothing; equal texts are always linked. Returns
    one row per document: doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links) and kept (whether it is this document). An empty table gives no rows.
    """
    signed = written(_signatures(docs, keys_a_side(percent)), "near_signatures")
    some = signed.where("n_shingles > 0")
    distinct = some.groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "half_keys")).alias("first"), F.count("*").alias("n"))
    distinct = written(distinct.select("set_a", "set_b", "n", F.col("first.doc_id").alias("doc_id"), F.col("first.half_keys").alias("half_keys")), "near_distinct")
    groups = components(_links(docs, _candidates(distinct, keys_a_side(percent)), percent)).withColumnRenamed("doc_id", "linked")
    named = distinct.join(groups, F.col("doc_id") == F.col("linked"), "left").where("n > 1 or linked is not null")
    named = written(named.select("set_a", "set_b", F.coalesce("component_id", "doc_id").alias("found")), "near_groups")
    rows = signed.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("found", "doc_id")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near duplicates among all `documents`."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
