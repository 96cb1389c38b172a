"""Joins against dimension-sized sides, broadcast only behind a size check.

A dimension side (the registry or a subset of its keys) is broadcast when it
has at most ``sinistral.broadcast.maxRows`` rows.  Beyond that the join is a
shuffle join salted on hot keys only: keys of the large side holding more
than half a shuffle partition's fair share of rows get one of
``sinistral.join.saltBuckets`` salts per row (from a hash of its own
columns), and only their dimension rows are copied once per salt.  A
registration number or tax ID carrying a third of all lines is spread over
that many tasks, while the rest of the dimension is not copied at all.
Adaptive skew-join splitting stays on as a second line of defence.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sinistral.session import cut_lineage, fits_broadcast, salt_buckets


@dataclass(frozen=True)
class Dimension:
    """A dimension-sized DataFrame and whether its size allows broadcasting.

    Subsets and projections of a broadcastable dimension stay broadcastable,
    so the check runs once per input, on a cheap scan.
    """

    df: DataFrame
    broadcastable: bool

    @staticmethod
    def checked(df: DataFrame) -> Dimension:
        return Dimension(df, fits_broadcast(df))

    def derive(self, df: DataFrame) -> Dimension:
        """A DataFrame no larger than this one (a subset, projection or aggregate of it)."""
        return Dimension(df, self.broadcastable)


def join_dimension(
    big: DataFrame,
    dim: Dimension,
    on: list[str] | Column,
    how: str = "inner",
    salt_from: list[str] | None = None,
    on_columns: tuple[list[str], list[str]] | None = None,
) -> DataFrame:
    """Join a large DataFrame to a dimension, broadcast or salted.

    ``on`` is a list of shared column names (or a Column condition when the
    dimension is broadcast).  ``salt_from`` names large-side columns whose
    hash spreads hot keys in the salted path; ``on_columns`` gives
    (big keys, dim keys) for a salted join with differently named keys.
    """
    if dim.broadcastable:
        return big.join(F.broadcast(dim.df), on, how)
    buckets = salt_buckets(big.sparkSession)
    seed = salt_from or big.columns
    big_keys, dim_keys = (on, on) if isinstance(on, list) else on_columns
    hot = hot_keys(big, big_keys)
    flags = hot.toDF(*[f"_hot_{i}" for i in range(len(big_keys))]).withColumn("_hot", F.lit(True))
    same = [big[k].eqNullSafe(flags[f"_hot_{i}"]) for i, k in enumerate(big_keys)]  # a null key can be hot too
    marked = big.join(F.broadcast(flags), reduce(and_, same), "left").select(*big.columns, "_hot")
    left = marked.withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(*seed), F.lit(buckets))).otherwise(F.lit(0)).cast("int")
    ).drop("_hot")
    hot_dim = hot.select(*[F.col(b).alias(d) for b, d in zip(big_keys, dim_keys)]).withColumn("_hot", F.lit(True))
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    right = dim.df.join(F.broadcast(hot_dim), dim_keys, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    if isinstance(on, list):
        joined = left.join(right, on + ["_salt"], how)
    else:
        cond = F.lit(True)
        for bk, dk in zip(big_keys, dim_keys):
            cond = cond & (left[bk] == right[dk])
        joined = left.join(right, cond & (left["_salt"] == right["_salt"]), how)
    return joined.drop("_salt")


def hot_keys(big: DataFrame, keys: list[str]) -> DataFrame:
    """Keys of ``big`` holding more than half a shuffle partition's fair share of its rows.

    At most twice the number of shuffle partitions keys can pass, so the
    result is always small enough to broadcast.  A partial aggregation over
    the key columns only, plus one count.
    """
    parts = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = cut_lineage(big.groupBy(*keys).agg(F.count("*").alias("_n")))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    threshold = max(1, total // (2 * parts))
    return counts.filter(F.col("_n") > threshold).select(*keys)
