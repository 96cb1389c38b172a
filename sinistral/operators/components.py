"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sinistral.session import cut_lineage


def _fingerprint(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id of ``links`` (two id columns, any order, repeats allowed).

    ``component_id`` is the smallest id reachable.  Each round hangs all
    greater neighbours of an id, then all its smaller ones, under its smallest
    neighbour, until only stars are left; the number of rounds grows with the
    logarithm of the longest chain.  Only joins and partial minimum
    aggregations run, so a hub with very many links is spread over tasks, and
    every round is checkpointed.  An empty table gives an empty result.
    """
    a, b = links.columns[:2]
    stars = (
        links.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
    )
    stars = cut_lineage(stars)
    seen = _fingerprint(stars)
    while seen[0]:
        both = stars.union(stars.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.filter("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        stars = cut_lineage(small.select("e.u", "e.v").filter("u != v").distinct())
        before, seen = seen, _fingerprint(stars)
        if before == seen:
            break
    roots = stars.select(F.col("v").alias("u"), "v").distinct()
    return stars.union(roots).toDF("id", "component_id")
