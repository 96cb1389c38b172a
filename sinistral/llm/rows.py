"""Telling rows apart where ids are null or repeated, and naming groups of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sinistral.operators.components import connected_components


def row_key() -> Column:
    """A 64-bit hash of a document's id and text; only repeats of the same document share it."""
    return F.xxhash64("doc_id", "text")


def name_groups(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id``: the least ``least_id`` among all classes reachable by links.

    ``classes`` has a unique ``row`` and ``least_id``, which may be null or
    repeated; ``links`` has pairs of ``row``.  A group without any id has a null name.
    """
    merged = connected_components(links).toDF("row", "_top")
    topped = classes.join(merged, "row", "left").withColumn("_top", F.coalesce("_top", "row"))
    return topped.join(topped.groupBy("_top").agg(F.min("least_id").alias("component_id")), "_top").drop("_top")
