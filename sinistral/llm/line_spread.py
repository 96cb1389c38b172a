"""Removal of boilerplate lines that many sites carry.

HyperLogLog sketches estimate how many sites hold each line.  They merge by aggregation, so no line's
documents meet in one task.  Lines whose estimate is near the threshold are counted exactly.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sinistral.llm.lines import SPACE, line_key, once
from sinistral.llm.rows import row_key
from sinistral.operators.joins import Dimension, join_dimension
from sinistral.session import cut_lineage

# A line is boilerplate if at least so many sites carry it.
MIN_SITES = 10
# Sketches of 2^10 registers err by about 3 %; estimates within this factor of the threshold are counted exactly.
SKETCH_BITS = 10
NEAR = 1.25


def document_lines(docs: DataFrame, site: str = "source") -> DataFrame:
    """``row``, ``text`` (a hash), ``site``, ``at`` (the place of the line, from 0) and ``line`` (a hash) of every line with a word."""
    keys = F.transform(F.split("text", "\n"), lambda x: F.when(F.btrim(x, F.lit(SPACE)) != "", line_key(x)))
    held = docs.select(row_key().alias("row"), F.xxhash64("text").alias("text"), F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"), F.posexplode(keys).alias("at", "line"))
    return held.filter("line is not null")


def wide_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line`` hashes on at least ``min_sites`` sites, of rows ``(site, line)``."""
    sketched = lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sites"))
    estimated = cut_lineage(sketched.select("line", F.hll_sketch_estimate("sites").alias("sites")).filter(F.col("sites") * NEAR >= min_sites))
    sure = F.col("sites") >= min_sites * NEAR
    near = lines.join(estimated.filter(~sure).select("line"), "line")
    exact = near.select("line", "site").distinct().groupBy("line").agg(F.count("*").alias("sites")).filter(F.col("sites") >= min_sites)
    return estimated.filter(sure).select("line").union(exact.select("line"))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and ``lines_removed`` (long).

    ``docs`` needs ``doc_id``, ``text`` and the ``site`` column; all columns are kept, except an
    earlier ``lines_removed``, which is replaced.  Lines are compared without case and outer white
    space.  A line on at least ``min_sites`` distinct sites is boilerplate and goes everywhere.  Exact copies of
    a text count for one site, so a text stays whole however many sites copy it; edited
    copies count for theirs.  Documents without boilerplate keep their text byte for
    byte; one of boilerplate only ends up empty.  Null texts stay null.  A null
    site is a site of its own.  Null and repeated ids are allowed.
    """
    lines = cut_lineage(document_lines(docs, site))
    spread = cut_lineage(lines.groupBy("line", "text").agg(F.min("site").alias("site")).select("line", "site"))
    wide = Dimension.checked(cut_lineage(wide_lines(spread, min_sites)))
    found = join_dimension(lines, wide, ["line"], salt_from=["row"]).groupBy("row").agg(F.sort_array(F.collect_set("at")).alias("found"))

    def rest(each: Column) -> Column:
        # The stretches between removed lines, so that the time grows with the lines alone.
        ends = F.concat("found", F.array(F.size(each)))
        start = lambda i: F.coalesce(F.get("found", i - 1) + 1, F.lit(0))
        return F.array_join(F.flatten(F.transform(ends, lambda end, i: F.slice(each, start(i) + 1, end - start(i)))), "\n")

    # The document travels as one value, so none of its columns can clash with those added here.
    marked = docs.select(F.struct(*docs.columns).alias("doc"), row_key().alias("row")).join(found, "row", "left")
    text = F.when(F.col("found").isNull(), F.col("doc.text")).otherwise(once(F.split("doc.text", "\n"), rest))
    columns = [text.alias("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != "lines_removed"]
    return marked.select(*columns, F.coalesce(F.size("found"), F.lit(0)).cast("long").alias("lines_removed"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id``, remaining ``text`` and ``lines_removed`` of the ``documents`` table."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return remove_boilerplate(docs).select("doc_id", "text", "lines_removed")
