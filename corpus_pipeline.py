"""From a document table to packed training windows, in five stages.

Each stage takes the documents that its predecessor kept, drops those it rejects, and leaves
the columns as they are; the last one packs what remains. Every stage's result is written
as Parquet and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm import decontamination, exact_dedup, near_dedup, packing, toxicity
from candleworks.llm.storage import written


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """All documents but those whose ids are listed; the list is written first, so its size is known to the planner."""
    ids = written(rejected.select(F.col("doc_id").alias("rejected_id")).distinct(), "rejected_documents")
    return docs.join(ids, docs["doc_id"] == ids["rejected_id"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the class models, trained on `labels`, don't call toxic."""
    scores = toxicity.scored_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, scores.where("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return _without(docs, exact_dedup.deduplicate(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, from a similarity of 0.8 up."""
    return _without(docs, near_dedup.near_duplicates(docs, percent=80).where("not kept"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no item of `benchmark`."""
    return _without(docs, decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into windows of 2,048 tokens that mix the sources by their shares."""
    pieces = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
