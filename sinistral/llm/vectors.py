"""Near-duplicate embeddings by tiles of int8 products.

Each vector is scaled to length one and rounded to 8 bits per component.  The
length of what rounding took away bounds the error of any product with it, so
one matrix product per tile settles most pairs for certain.  Only the rest is
computed again in double precision.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sinistral.llm.rows import name_groups
from sinistral.session import cut_lineage

SIMILARITY = 0.95
# Vectors per block; a tile compares two blocks.
BLOCK = 4096
# Rows of a tile multiplied at a time.
STRIP = 512
# Allowance for float32 rounding in a product of vectors of length one.
SLACK = 1e-5


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """8-bit codes times their scale, and a bound on the length of each vector's rounding error."""
    scale = np.abs(unit).max(1, keepdims=True) / 127
    coded = np.rint(unit / scale).astype(np.int8) * scale
    return coded.astype(np.float32), np.linalg.norm(unit - coded, axis=1) + 1e-7


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each pair; ``parent`` maps every member to its group's first one."""
    while len(a):
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def compare(left: np.ndarray, right: np.ndarray, same: bool, similarity: float, weights: tuple[np.ndarray, np.ndarray]):
    """Links within a tile: for each row of both blocks, the weight linked to it and the first row of its group.

    ``left`` and ``right`` hold vectors of length one in double precision; with
    ``same`` they are one block, and each pair counts once.
    """
    codes_a, error_a = quantise(left)
    codes_b, error_b = quantise(right)
    n, m = len(left), len(right)
    shift = 0 if same else n
    linked, parent = np.zeros(shift + m, np.int64), np.arange(shift + m)
    widest = error_b.max()
    for at in range(0, n, STRIP):
        products = codes_a[at : at + STRIP] @ codes_b.T
        lowest = similarity - SLACK - error_a[at : at + STRIP].max() - (1 + error_a[at : at + STRIP].max()) * widest
        i, j = np.nonzero(products >= np.float32(lowest))
        value = products[i, j]
        i = i + at
        if same:
            later = j > i
            i, j, value = i[later], j[later], value[later]
        bound = SLACK + error_a[i] + (1 + error_a[i]) * error_b[j]
        linked_here = value - bound >= similarity
        unsure = np.flatnonzero(~linked_here & (value + bound >= similarity))
        for part in range(0, len(unsure), 1 << 14):
            k = unsure[part : part + (1 << 14)]
            linked_here[k] = np.einsum("ij,ij->i", left[i[k]], right[j[k]]) >= similarity
        i, j = i[linked_here], j[linked_here]
        linked += np.bincount(i, weights[1][j], shift + m).astype(np.int64)
        linked += np.bincount(j + shift, weights[0][i], shift + m).astype(np.int64)
        _merge(parent, i, j + shift)
    return linked, parent


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every vector.

    ``vectors`` needs ``vec_id`` (long) and ``embedding`` (array of float or
    double); other columns are ignored.  Two vectors of the same length are linked when their
    cosine in double precision is at least ``similarity``.  ``n_links`` counts
    a vector's links, ``component_id`` is the smallest id reachable by links, and
    the vector with that id is ``kept``.  Null, empty and zero vectors, and those with a null, infinite
    or NaN component, link with nothing.  Every row gives one row, also with a repeated id;
    rows without an id are linked too, but never name a group.

    Equal vectors are compared once, with their number as weight.  Tiles
    return sums and one link per row, never their pairs.
    """
    value = vectors.schema["embedding"].dataType.elementType.simpleString()
    kind = "<f4" if value == "float" else "<f8"
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))) & F.exists("embedding", lambda x: x != 0)
    fine = F.coalesce(fine, F.lit(False))
    usable = vectors.filter(fine).select(F.col("vec_id").cast("long"), "embedding", F.xxhash64("embedding").alias("key"), F.hash("embedding").alias("key_2"))
    firsts = usable.groupBy("key", "key_2").agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    firsts = cut_lineage(firsts.withColumn("row", F.monotonically_increasing_id()))
    blocks = max(1, math.ceil(firsts.count() / BLOCK))

    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        flat = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return pa.table({
            "size": table.column("size")[:1], "block": table.column("block")[:1],
            "ids": [table.column("row").to_numpy().tobytes()], "copies": [table.column("copies").to_numpy().tobytes()],
            "data": [flat.astype(kind).tobytes()],
        })

    dealt = firsts.withColumns({"size": F.size("embedding"), "block": F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")})
    packed = cut_lineage(dealt.groupBy("size", "block").applyInArrow(pack, "size int, block int, ids binary, copies binary, data binary"))
    partners = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    tiles = packed.withColumn("other", partners).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def tile(table: pa.Table) -> pa.Table:
        rows = table.sort_by("block").to_pylist()
        width = rows[0]["size"]
        ids, copies, units = [], [], []
        for row in rows:
            ids.append(np.frombuffer(row["ids"], np.int64))
            copies.append(np.frombuffer(row["copies"], np.int64))
            data = np.frombuffer(row["data"], kind).reshape(-1, width).astype(np.float64)
            data = data / np.abs(data).max(1, keepdims=True)
            units.append(data / np.linalg.norm(data, axis=1, keepdims=True))
        same = rows[0]["low"] == rows[0]["high"]
        if not same and len(rows) < 2:
            return pa.table({"id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "head": pa.array([], pa.int64())})
        links, parent = compare(units[0], units[-1], same, similarity, (copies[0], copies[-1]))
        every = ids[0] if same else np.concatenate(ids)
        some = np.flatnonzero(links)
        return pa.table({"id": every[some], "links": links[some], "head": every[parent[some]]})

    met = cut_lineage(tiles.groupBy("size", "low", "high").applyInArrow(tile, "id long, links long, head long"))
    counts = met.groupBy(F.col("id").alias("row")).agg(F.sum("links").alias("links"))
    found = (
        name_groups(firsts.drop("embedding"), met.select("id", "head")).join(counts, "row", "left")
        .select("key", "key_2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    )
    placed = usable.join(found, ["key", "key_2"]).select("vec_id", "n_links", "component_id")
    vec_id = F.col("vec_id").cast("long")
    others = vectors.filter(~fine).select(vec_id, F.lit(0).cast("long").alias("n_links"), vec_id.alias("component_id"))
    return placed.union(others).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of all ``embeddings`` with a cosine of 0.95 or more."""
    return near_vectors(spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")))
