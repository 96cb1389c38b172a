"""Token counts of a corpus for every context limit, from an exact histogram of document lengths."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sinistral.llm.tokens import encoder, read_vocabulary, text_bytes
from sinistral.session import cut_lineage

# Lengths per block: sums run within a block, and once over the blocks.
BLOCK = 4096


def document_lengths(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``n_tokens`` (long) of each row's ``text``; null and empty texts have 0."""
    vocabulary = read_vocabulary(vocabulary_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode_all
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n_tokens": pa.array([len(ids) // 4 for ids in encode(text_bytes(batch.column(0)))], pa.int64())})

    return docs.select("text").mapInArrow(count, "n_tokens long")


def context_limits(lengths: DataFrame) -> DataFrame:
    """What a context limit costs, for each limit equal to a document length that occurs.

    ``lengths`` has one ``n_tokens`` per document.  Columns, all exact:

    * ``context_limit``, and ``n_docs`` documents of exactly that length
    * ``docs_within``, ``docs_over``: documents that fit, and that are cut
    * ``share_within``: the share that fits, so the first row with a share of
      ``q`` or more is the ``q`` quantile of the lengths
    * ``tokens_total``: tokens of the corpus; ``tokens_kept``: of them, those
      left when every document is cut to the limit

    Between two listed limits the values follow from the lower one's:
    ``tokens_kept`` grows by ``docs_over`` per token.  An empty table gives no
    rows.  Documents meet only as counts per length.  Running sums are taken
    within blocks of lengths, and over one total per block.
    """
    histogram = cut_lineage(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")).withColumn("block", F.expr(f"n_tokens div {BLOCK}")))
    sums = [F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("tokens")]
    blocks = histogram.groupBy("block").agg(*sums)
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("docs").over(later), F.lit(0)).alias("docs_later"),
        F.sum("docs").over(everything).alias("docs_total"),
        F.coalesce(F.sum("tokens").over(later), F.lit(0)).alias("tokens_later"),
        F.sum("tokens").over(everything).alias("tokens_total"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    over = F.col("docs_later") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0))
    tokens_over = F.col("tokens_later") + F.coalesce(F.sum(F.col("n_docs") * F.col("n_tokens")).over(longer), F.lit(0))
    rows = histogram.join(blocks, "block").withColumns({"docs_over": over, "tokens_over": tokens_over})
    return rows.select(
        F.col("n_tokens").alias("context_limit"),
        "n_docs",
        (F.col("docs_total") - F.col("docs_over")).alias("docs_within"),
        "docs_over",
        ((F.col("docs_total") - F.col("docs_over")) / F.col("docs_total")).alias("share_within"),
        "tokens_total",
        (F.col("tokens_total") - F.col("tokens_over") + F.col("docs_over") * F.col("n_tokens")).alias("tokens_kept"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Context limits of the ``documents`` table, each text encoded whole."""
    return context_limits(document_lengths(spark.read.parquet(os.path.join(data_dir, "documents.parquet"))))
