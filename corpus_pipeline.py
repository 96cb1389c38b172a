"""A training corpus from raw documents, in stages that each write a table and read it back.

Every stage takes ``(spark, docs, data_dir)`` and works on all that the stage
before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sinistral.llm.line_spread import remove_boilerplate
from sinistral.llm.mixing import mix
from sinistral.llm.near_copies import near_copies
from sinistral.llm.packing import pack_documents
from sinistral.llm.quality_rules import judge
from sinistral.llm.rows import row_key
from sinistral.session import cut_lineage, work_dir


def reject_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rejected = judge(docs.withColumn("doc_id", row_key())).filter(~F.col("kept")).select(F.col("doc_id").alias("_row"))
    return docs.join(rejected, row_key() == F.col("_row"), "left_anti")


def remove_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the boilerplate lines of many sites; ``n_chars`` follows the text."""
    cleaned = remove_boilerplate(docs)
    shorter = F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", shorter).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, and one of rows that are repeated whole."""
    found = near_copies(docs.withColumn("doc_id", row_key())).groupBy(F.col("doc_id").alias("_row")).agg(
        F.min("component_id").alias("first"), F.count("*").alias("times")
    )
    found = cut_lineage(found.filter("_row != first or times > 1"))
    single = docs.join(found, row_key() == F.col("_row"), "left_anti")
    repeated = docs.withColumn("_row", row_key()).join(found.filter("_row = first"), "_row", "left_semi")
    return single.union(repeated.dropDuplicates(["_row"]).select(docs.columns))


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn so that toxic text keeps a quarter of its tokens; other domains keep theirs."""
    return mix(docs, spark.read.parquet(os.path.join(data_dir, "labels.parquet")), {"toxic": 0.25})


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of every document with their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", reject_poor),
    ("line_dedup", remove_common_lines),
    ("near_copies", keep_one_copy),
    ("domain_mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written under the shared work folder."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
