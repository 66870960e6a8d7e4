"""Removing lines that many sites repeat: menus, notices, licence texts.

The spread of a line is the number of distinct sites that carry it. HyperLogLog sketches,
merged by aggregation, estimate it for every line hash in one pass. Only lines whose
estimate lies within the sketch's error of the threshold are counted exactly. Lines spread
over enough sites leave every document; all other lines stay, in order. Built-in functions
do all the work, and texts move once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm.storage import written

MIN_SITES = 10
SKETCH_LOG2 = 10
ERRORS = 5


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes (h, g) of the lines that at least `min_sites` distinct sites carry.

    `lines` has h, g and site, one row per line. The estimate decides where it is more than
    five standard errors from the threshold; the rest gets exact distinct counts.
    """
    spread = lines.groupBy("h", "g").agg(F.count("*").alias("n"), F.hll_sketch_agg("site", SKETCH_LOG2).alias("sketch"))
    # A line with fewer rows than the threshold can't reach it.
    spread = written(spread.where(F.col("n") >= min_sites).select("h", "g", F.hll_sketch_estimate("sketch").alias("sites")), "line_spread")
    margin = max(1.0, ERRORS * 1.04 / 2 ** (SKETCH_LOG2 / 2) * min_sites)
    near = spread.where(F.abs(F.col("sites") - min_sites) <= margin).select("h", "g")
    exact = lines.join(near, ["h", "g"], "left_semi").distinct().groupBy("h", "g").count().where(F.col("count") >= min_sites)
    return spread.where(F.col("sites") > min_sites + margin).select("h", "g").unionByName(exact.select("h", "g"))


def remove_widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Drop widespread lines from every document: doc_id, text, n_lines, n_removed.

    `docs` needs doc_id, text and source (the site); other columns are not read. Lines are
    compared without the white space around them; blank lines are never removed. A null text
    stays null with no lines; a null source counts as one more site. A document that loses
    all its lines keeps an empty text. Rows that share a doc_id lose the lines found in any
    of them at the same place, so give copies ids of their own. An empty table gives no rows.
    """
    line = F.trim(F.col("line"), F.lit(" \t\r"))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("site"), F.posexplode(_lines(F.col("text"))).alias("at", "line")).where(line != "")
    rows = rows.select("doc_id", "at", "site", F.xxhash64(line).alias("h"), F.hash(line).alias("g"))
    common = written(widespread_lines(rows.select("h", "g", "site"), min_sites), "widespread_lines")
    removed = rows.join(common, ["h", "g"], "left_semi").groupBy(F.col("doc_id").alias("of")).agg(F.sort_array(F.collect_set("at")).alias("removed"))
    joined = docs.select("doc_id", "text").join(written(removed, "removed_lines"), F.col("doc_id") == F.col("of"), "left")
    # What stays are the runs of lines between removed ones.
    edges = F.concat(F.array(F.lit(-1)), F.col("removed"), F.array(F.size("lines")))
    runs = F.transform(F.sequence(F.lit(1), F.size("edges") - 1), lambda k: F.slice("lines", F.element_at("edges", k) + 2, F.element_at("edges", k + 1) - F.element_at("edges", k) - 1))
    split = joined.withColumn("lines", F.when(F.col("removed").isNotNull(), _lines(F.col("text")))).withColumn("edges", F.when(F.col("removed").isNotNull(), edges))
    kept = F.array_join(F.flatten(runs), "\n")
    n_lines = F.coalesce(F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"))) + 1, F.lit(0))
    return split.select("doc_id", F.when(F.col("removed").isNull(), F.col("text")).otherwise(kept).alias("text"), n_lines.alias("n_lines"), F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that ten or more sources repeat from all `documents`."""
    return remove_widespread_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
