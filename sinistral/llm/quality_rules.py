"""Quality verdicts: counts within each document, and lines that many documents of a host repeat.

Only column expressions, joins and grouped aggregations run; nothing leaves
the JVM.  Texts are read once, into a compact table of counts and line hashes.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sinistral.llm.lines import line_key, lines_of, once, window_hashes, words_of
from sinistral.operators.joins import Dimension, join_dimension
from sinistral.session import cut_lineage

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A line is boilerplate of a host if more distinct documents than this carry it there.
LINE_DOCUMENTS = 10
# A document is depleted if boilerplate lines leave it less than this share of its words.
MIN_OWN_PERCENT = 20


def _repeated_words(hashes: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more in the text."""

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - at, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(ranked: Column) -> Column:
        def twice(x: Column, i: Column) -> Column:
            after = F.get(ranked, i + 1)["h"] == x["h"]
            before = F.when(i > 0, F.get(ranked, i - 1)["h"] == x["h"])
            return F.coalesce(after, F.lit(False)) | F.coalesce(before, F.lit(False))

        return F.sort_array(F.filter(ranked, twice)["at"])

    ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    several = once(once(ranked, repeated), covered)
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(several)


def text_counts(docs: DataFrame, host: str = "source") -> DataFrame:
    """One compact row per document: its counts, a hash of its text, and its lines: ``line``, a hash within the host, and ``words``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    site = F.coalesce(F.col(host).cast("string"), F.lit(""))

    def counts(words: Column) -> Column:
        return once(
            window_hashes(words),
            lambda hashes: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                _repeated_words(hashes).cast("long").alias("n_repeat_words"),
            ),
        )

    def lines(found: Column) -> Column:
        return F.struct(
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
            F.transform(found, lambda x: F.struct(F.xxhash64(site, line_key(x)).alias("line"), F.size(words_of(x)).alias("words"))).alias("each"),
        )

    read = docs.select(
        F.col("doc_id"),
        F.xxhash64(text).alias("text"),
        (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        once(words_of(text), counts).alias("c"),
        once(lines_of(text), lines).alias("l"),
    )
    return read.select("doc_id", "text", "n_symbols", "c.*", F.col("l.n_dup_lines"), F.col("l.each").alias("lines"))


def judge(docs: DataFrame, host: str = "source", line_documents: int = LINE_DOCUMENTS) -> DataFrame:
    """Counts and verdict of every document.

    ``docs`` needs ``doc_id``, ``text`` and the ``host`` column.
    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (equal to an earlier line), ``n_repeat_words``
    (in repeated three-word windows), ``n_host_words`` (in boilerplate lines of the
    host), ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or over half of them repeated.  A line, without its case and
    outer white space, that more than ``line_documents`` distinct documents of one host hold counts as
    removed; a document is kept if it passed the base rules and keeps at least a fifth of its words.
    Exact copies are one document, so a text is not rejected for having them; edited copies are
    several.  Null and empty texts have zero counts and fail.  A null host is a host
    of its own.  Every row gives one row, also with a null or repeated id.
    """
    counted = cut_lineage(text_counts(docs, host).withColumn("row", F.monotonically_increasing_id()))
    lines = counted.select("row", "text", F.inline("lines"))
    documents = lines.select("line", "text").distinct().groupBy("line").agg(F.count("*").alias("n"))
    common = Dimension.checked(cut_lineage(documents.filter(F.col("n") > line_documents).select("line")))
    removed = join_dimension(lines, common, ["line"], salt_from=["row"]).groupBy("row").agg(F.sum("words").alias("n_host_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    own = F.col("n_words") - F.col("n_host_words")
    return (
        counted.drop("lines", "text").join(removed, "row", "left")
        .withColumn("n_host_words", F.coalesce("n_host_words", F.lit(0)))
        .withColumn("base_failed", failed)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_host_words", "base_failed",
            (~F.col("base_failed") & (100 * own >= MIN_OWN_PERCENT * F.col("n_words"))).alias("kept"),
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts over the ``documents`` table."""
    return judge(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
