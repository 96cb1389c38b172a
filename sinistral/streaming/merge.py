"""A persistent facts table that ledger deliveries are merged into, member by member.

Applying deliveries replaces, for every member whose incoming delivery is
newer than the one in the table, all of its rows by the rows of the new
delivery.  An older or already applied delivery changes nothing, so
applying the same deliveries twice, or in any order, gives the same table.

Layout under ``table_dir``: ``data-<n>`` (facts partitioned by ``archive``),
``deliveries`` (every delivery applied) and ``generations`` (the numbers ``n``; the greatest counts).
A merge only adds: a redelivered member's own rows and, as the last step, its
delivery.  Readers keep each member's latest delivery.  Rows of a merge that stopped
before that step stay hidden, and repeating the merge adds equal rows, which readers collapse.
:func:`compact` writes the rows that count as the next generation and then names it,
in one small file, so a stop at any point leaves a whole table.  Merging and
compacting take turns; readers may run at any time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sinistral.operators.facts import FACT_COLUMNS, match_registry
from sinistral.operators.joins import Dimension
from sinistral.operators.ledger import CLAIMS_LINE_COLUMNS, LINE_KEY, claims_only, with_archive_period, with_expense
from sinistral.functions.period import is_archive_name
from sinistral.session import cut_lineage, read_if_present

GENERATIONS = "generations"
DELIVERIES = "deliveries"
TABLE_COLUMNS = [*FACT_COLUMNS, "landed_at"]

_DELIVERY_SCHEMA = "archive string, member string, landed_at timestamp"
_DATA_SCHEMA = (
    "member string, line_no long, ord long, reg_id string, cnpj string, legal_name string, "
    "expense decimal(18,2), quarter int, year int, landed_at timestamp, archive string"
)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    found = read_if_present(spark, path, schema)
    return found if found is not None else spark.createDataFrame([], schema)


def applied_deliveries(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest applied delivery of each member."""
    every = _read_or_empty(spark, os.path.join(table_dir, DELIVERIES), _DELIVERY_SCHEMA)
    return every.groupBy("archive", "member").agg(F.max("landed_at").alias("landed_at"))


def generation(spark: SparkSession, table_dir: str) -> int:
    """The number of the data folder that counts."""
    return _read_or_empty(spark, os.path.join(table_dir, GENERATIONS), "n int").agg(F.max("n")).first()[0] or 0


def data_dir(table_dir: str, number: int) -> str:
    return os.path.join(table_dir, f"data-{number:06d}")


def compact(spark: SparkSession, table_dir: str) -> str:
    """Rewrite the table without the rows of superseded deliveries; returns the old data folder.

    The old folder is no longer read by new readers.  Whoever made it removes it once running ones have ended.
    """
    number = generation(spark, table_dir)
    target = data_dir(table_dir, number + 1)
    read_merged_facts(spark, table_dir).write.mode("overwrite").partitionBy("archive").parquet(target)
    spark.range(1).select(F.lit(number + 1).alias("n")).coalesce(1).write.mode("append").parquet(os.path.join(table_dir, GENERATIONS))
    return data_dir(table_dir, number)


def read_merged_facts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table: rows of each member's applied delivery only."""
    data = _read_or_empty(spark, data_dir(table_dir, generation(spark, table_dir)), _DATA_SCHEMA)
    kept = data.join(applied_deliveries(spark, table_dir), ["archive", "member", "landed_at"], "left_semi")
    return kept.select(*TABLE_COLUMNS).distinct()


def merge_deliveries(lines: DataFrame, registry: Dimension, table_dir: str) -> int:
    """Merge the deliveries present in ``lines`` into the table; returns how many members changed."""
    spark = lines.sparkSession
    scoped = lines.filter(is_archive_name("archive"))
    incoming = scoped.groupBy("archive", "member").agg(F.max("landed_at").alias("landed_at"))
    applied = applied_deliveries(spark, table_dir)
    winners = incoming.alias("i").join(applied.alias("a"), ["archive", "member"], "left").filter(
        F.col("a.landed_at").isNull() | (F.col("i.landed_at") > F.col("a.landed_at"))
    ).select("archive", "member", F.col("i.landed_at").alias("landed_at"))
    winners = cut_lineage(winners)
    n_winners = winners.count()
    if n_winners == 0:
        return 0

    claims = claims_only(scoped).join(winners, ["archive", "member", "landed_at"], "left_semi")
    # Rows equal in the line key are copies: a hash distinct over the needed columns collapses them.
    claims = claims.select(*LINE_KEY, *CLAIMS_LINE_COLUMNS).distinct()
    parsed = with_archive_period(with_expense(claims))
    new_rows = match_registry(parsed, registry, keep=["landed_at"]).select(*TABLE_COLUMNS)
    new_rows.write.mode("append").partitionBy("archive").parquet(data_dir(table_dir, generation(spark, table_dir)))
    winners.write.mode("append").parquet(os.path.join(table_dir, DELIVERIES))
    return n_winners


def delivery_waves(lines: DataFrame) -> DataFrame:
    """Each delivery with ``wave``: 1 for a member's first delivery, 2 for its second, and so on."""
    from pyspark.sql import Window

    deliveries = lines.select("archive", "member", "landed_at").distinct()
    w = Window.partitionBy("archive", "member").orderBy("landed_at")
    return deliveries.withColumn("wave", F.row_number().over(w))
