"""Skew-safe numbering within groups equals a plain sort, also when one key holds a third of the rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sinistral.operators.registry_audit import number_within_groups


def test_hot_key_numbered_like_a_sort(spark):
    rng = random.Random(7)
    ords = rng.sample(range(100_000), 3000)
    rows = [("HOT" if i % 3 == 0 else f"k{rng.randrange(200)}", o) for i, o in enumerate(ords)]
    rows.append((None, 100_001))  # a null key is its own group
    df = spark.createDataFrame(rows, "key string, ord long")

    got = {r.ord: (r._pos, r._size) for r in number_within_groups(df, "key", "ord", slices=8).collect()}

    expected = {}
    groups: dict = {}
    for key, o in rows:
        groups.setdefault(key, []).append(o)
    for members in groups.values():
        for pos, o in enumerate(sorted(members), start=1):
            expected[o] = (pos, len(members))
    assert got == expected


def test_hot_key_spans_several_slices(spark):
    df = spark.createDataFrame([("HOT" if i % 3 == 0 else f"k{i % 50}", i) for i in range(3000)], "key string, ord long")
    slices = df.repartitionByRange(8, "key", "ord").select("key", F.spark_partition_id().alias("s"))
    hot_slices = slices.filter(F.col("key") == "HOT").select("s").distinct().count()
    assert hot_slices >= 2
