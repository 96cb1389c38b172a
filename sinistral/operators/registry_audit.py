"""Operator-registry checks: first row per tax ID, repeats, conflicts and identity groups.

The registry is dimension-sized; these run as grouped aggregations and
windows over it.  "First" always means the lowest ``ord`` (file order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sinistral.constants import CONFLICT_MARK, CONFLICT_REPORT_WIDTH
from sinistral.functions.cnpj import cnpj_defect
from sinistral.operators.components import connected_components
from sinistral.session import cut_lineage

AUDITED = ("reg_id", "modality", "state")
REGISTRY_COLUMNS = ["ord", "reg_id", "cnpj", "legal_name", "modality", "state"]


def cnpj_validation(registry: DataFrame) -> DataFrame:
    """Each distinct non-null tax-ID text with its digits and validity."""
    return registry.filter(F.col("cnpj").isNotNull()).select(
        "cnpj", F.col("cnpj_digits").alias("digits"), F.col("cnpj_valid").alias("valid")
    ).distinct()


def first_per_cnpj(registry: DataFrame) -> DataFrame:
    """The lowest-ord row of each non-null tax-ID text, whole (planned as a group limit)."""
    w = Window.partitionBy("cnpj").orderBy("ord")
    ranked = registry.filter(F.col("cnpj").isNotNull()).withColumn("_n", F.row_number().over(w))
    return ranked.filter(F.col("_n") == 1).drop("_n")


def number_within_groups(df: DataFrame, key: str, order: str, slices: int | None = None) -> DataFrame:
    """Add ``_pos`` (1-based position within the ``key`` group by ``order``) and ``_size`` (the group's rows).

    ``order`` must be unique.  Rows are range-partitioned on (key, order), so
    a key holding a third of all rows is cut into many slices instead of
    sorted by one task.  Each slice numbers its own rows, and a small table
    of per-slice counts (at most one row per slice and key) gives each
    slice's offset within its group.  The slicing is materialised once so
    both uses see the same slices.
    """
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = cut_lineage(df.repartitionByRange(n, key, order).withColumn("_slice", F.spark_partition_id()))
    counts = sliced.groupBy("_slice", key).agg(F.count("*").alias("_count"))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_slice").alias("_o_slice"),
        F.col(key).alias("_o_key"),
        F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_count").over(Window.partitionBy(key)).alias("_size"),
    )
    local = Window.partitionBy("_slice", key).orderBy(order)
    numbered = sliced.withColumn("_local", F.row_number().over(local))
    # Null keys form a group of their own, so the join is null-safe.
    same = (F.col("_slice") == F.col("_o_slice")) & F.col(key).eqNullSafe(F.col("_o_key"))
    joined = numbered.join(offsets, same)
    return joined.withColumn("_pos", F.col("_local") + F.col("_offset")).drop(
        "_slice", "_local", "_offset", "_o_slice", "_o_key"
    )


def duplicate_cnpj_rows(registry: DataFrame) -> DataFrame:
    """Rows whose tax-ID text occurs on several rows, numbered in file order, with the group size.

    Numbering is skew-safe (:func:`number_within_groups`): a tax ID on a
    large share of all rows, such as an all-zeros placeholder, is spread
    over many tasks.
    """
    rows = registry.filter(F.col("cnpj").isNotNull()).select(*REGISTRY_COLUMNS)
    numbered = number_within_groups(rows, "cnpj", "ord")
    return numbered.filter(F.col("_size") >= 2).select(
        *REGISTRY_COLUMNS, F.col("_pos").cast("int").alias("dup_no"), F.col("_size").alias("n_rows")
    )


def registry_audit(registry: DataFrame) -> DataFrame:
    """Repeated tax IDs whose registration, kind or state holds several non-null values.

    ``conflict_columns`` lists them in the order reg_id, modality, state;
    ``n_rows`` counts every row of the tax ID.  Nulls alone never conflict.
    """
    groups = registry.filter(F.col("cnpj").isNotNull()).groupBy("cnpj").agg(
        F.count("*").alias("n_rows"),
        *[F.count_distinct(c).alias(f"_{c}") for c in AUDITED],
    )
    conflicts = F.array_compact(F.array(*[F.when(F.col(f"_{c}") > 1, F.lit(c)) for c in AUDITED]))
    audited = groups.filter(F.col("n_rows") >= 2).select("cnpj", conflicts.alias("conflict_columns"), "n_rows")
    return audited.filter(F.size("conflict_columns") > 0)


def registry_conflicts_wide(registry: DataFrame, width: int = CONFLICT_REPORT_WIDTH) -> DataFrame:
    """Each audited tax ID's first ``width`` rows spread into numbered columns.

    Values of conflicting columns get the inconsistency mark; nulls stay
    null; ``conflict_columns`` is joined by ', '; ``n_rows`` is the true count.
    """
    audit = registry_audit(registry)
    # The first rows per tax ID are chosen before the join, where the rank
    # filter plans as a partial group limit ahead of the shuffle.
    w = Window.partitionBy("cnpj").orderBy("ord")
    firsts = registry.filter(F.col("cnpj").isNotNull()).withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= width)
    rows = firsts.join(audit.select("cnpj", "conflict_columns"), "cnpj")
    marked = {
        c: F.when(F.array_contains("conflict_columns", c) & F.col(c).isNotNull(), F.concat(F.col(c), F.lit(CONFLICT_MARK))).otherwise(F.col(c))
        for c in AUDITED
    }
    spread = rows.groupBy("cnpj").agg(
        *[
            F.max(F.when(F.col("_n") == n, marked[c])).alias(f"{c}_{n}")
            for n in range(1, width + 1)
            for c in AUDITED
        ]
    )
    return audit.join(spread, "cnpj").select(
        "cnpj",
        *[f"{c}_{n}" for n in range(1, width + 1) for c in AUDITED],
        F.array_join("conflict_columns", ", ").alias("conflict_columns"),
        "n_rows",
    )


def registry_conflict_stats(registry: DataFrame) -> DataFrame:
    """One row: repeated tax IDs, and how many of them conflict; (0, 0) when there are none."""
    groups = registry.filter(F.col("cnpj").isNotNull()).groupBy("cnpj").agg(
        F.count("*").alias("n_rows"), *[F.count_distinct(c).alias(f"_{c}") for c in AUDITED]
    )
    conflicting = F.greatest(*[F.col(f"_{c}") for c in AUDITED]) > 1
    return groups.agg(
        F.count_if(F.col("n_rows") >= 2).cast("long").alias("n_repeated"),
        F.count_if((F.col("n_rows") >= 2) & conflicting).cast("long").alias("n_conflicting"),
    )


def cnpj_defect_profile(registry: DataFrame) -> DataFrame:
    """Registry rows counted by what is wrong with their tax ID (first matching class)."""
    return registry.groupBy(cnpj_defect("cnpj", "cnpj_digits").alias("defect")).agg(F.count("*").alias("n"))


def duplicate_registration_keys(registry: DataFrame) -> DataFrame:
    """Registration keys (leading zeros removed) on two or more registry rows, with their tax IDs."""
    return (
        registry.filter(F.col("reg_key").isNotNull())
        .groupBy("reg_key")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("cnpj").alias("n_cnpj"))
        .filter(F.col("n_rows") >= 2)
    )


def operator_identity_groups(registry: DataFrame) -> DataFrame:
    """Connected components of registry rows linked by equal tax-ID digits or registration keys.

    Every row is linked to the first row with each of its keys, so a key on a
    third of all rows gives one link per row, and links chain through any number of rows.
    """
    keys = F.array(
        F.when(F.col("cnpj_digits") != "", F.concat(F.lit("c:"), "cnpj_digits")),
        F.when(F.col("reg_key").isNotNull(), F.concat(F.lit("r:"), "reg_key")),
    )
    held = registry.select("ord", F.explode(F.array_compact(keys)).alias("key"))
    firsts = held.groupBy("key").agg(F.min("ord").alias("first"))
    groups = connected_components(held.join(firsts, "key").select("ord", "first")).toDF("ord", "label")
    labels = registry.select("ord").join(groups, "ord", "left").select("ord", F.coalesce("label", "ord").alias("label"))
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "label").select("ord", F.col("label").cast("long").alias("group_id"), "group_size")
