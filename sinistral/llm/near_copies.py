"""Near-duplicate documents by an exact join on the Jaccard similarity of word n-gram sets.

The global order of n-gram hashes is cut into vertical fragments.  Each
fragment is counted on its own, and the partial counts are summed: first per
document, to drop those that share too few n-grams with any other, then per
pair, to get the exact overlap.  N-grams travel as packed arrays, one per
fragment and batch of documents, never as one row each from the whole corpus.

Large groups of near copies cost no pair per pair of members.  Documents with
equal sets are one class.  Classes are first linked to one leader per group,
and pairs are then sought only between groups that are still apart.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sinistral.operators.components import connected_components
from sinistral.llm.rows import name_groups
from sinistral.llm.wordhash import shingle_sets
from sinistral.session import cut_lineage

# Fragments in which the overlap of a pair is counted.
PAIR_FRAGMENTS = 4


def _pack(values: np.ndarray) -> bytes:
    """The low 32 bits of each hash; the number of its fragment stands for the high ones."""
    return values.astype("<u4").tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<u4")


def _cut(width: int, fragments: int):
    """Batches of texts to one packed row per fragment."""
    schema = pa.schema([("batch", pa.string()), ("fragment", pa.int32()), ("sizes", pa.binary()), ("grams", pa.binary()), ("info", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for i, batch in enumerate(batches):
            sets = list(shingle_sets(batch.column(1), width))
            if not sets:
                continue
            sizes = np.array([len(s) for s in sets], np.int64)
            grams = np.concatenate(sets)
            owner = np.repeat(np.arange(len(sets)), sizes)
            keys = np.zeros(len(sets), np.uint64)
            np.add.at(keys, owner, grams)
            ids = batch.column(0)
            info = np.stack([ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False), sizes, keys.view(np.int64)])
            place = ((grams >> np.uint64(40)) * np.uint64(fragments) >> np.uint64(24)).astype(np.int32)
            order = np.argsort(place, kind="stable")
            grams, owner, place = grams[order], owner[order], place[order]
            ends = np.searchsorted(place, np.arange(fragments + 1))
            rows = []
            home = (part + i) % fragments
            for f in range(fragments):
                a, b = ends[f], ends[f + 1]
                if a == b and f != home:
                    continue
                counts = np.bincount(owner[a:b], minlength=len(sets)).astype(np.uint32)
                rows.append((f"{part}:{i}", f, counts.tobytes(), _pack(grams[a:b]), info.tobytes() if f == home else None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return run


def _mark_shared(table: pa.Table) -> pa.Table:
    """One fragment: keep the n-grams that two or more documents hold."""
    data = table.select(["batch", "fragment", "sizes", "grams", "info"]).to_pydict()
    parts = [_unpack(g) for g in data["grams"]]
    grams = np.concatenate(parts)
    order = np.argsort(grams)
    ranked = grams[order]
    same = np.zeros(len(grams) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    shared = np.zeros(len(grams), bool)
    shared[order] = same[1:] | same[:-1]
    at = 0
    for i, part in enumerate(parts):
        keep = shared[at : at + len(part)]
        at += len(part)
        sizes = np.frombuffer(data["sizes"][i], np.uint32)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        data["sizes"][i] = np.bincount(owner[keep], minlength=len(sizes)).astype(np.uint32).tobytes()
        data["grams"][i] = _pack(part[keep])
    return pa.table(data, schema=table.select(["batch", "fragment", "sizes", "grams", "info"]).schema)


def _gather(percent: int):
    """One batch of documents: sum its fragments, keep the n-grams of documents that can have a link."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.int64()), ("grams", pa.list_(pa.int64()))])

    def run(table: pa.Table) -> pa.Table:
        data = table.to_pydict()
        info = next(x for x in data["info"] if x is not None)
        ids, unnamed, sizes, keys = np.frombuffer(info, np.int64).reshape(4, -1)
        counts = [np.frombuffer(s, np.uint32) for s in data["sizes"]]
        total = np.sum(counts, axis=0, dtype=np.int64)
        alive = (sizes > 0) & (100 * total >= percent * sizes)
        owners, grams = [], []
        for fragment, count, packed in zip(data["fragment"], counts, data["grams"]):
            owner = np.repeat(np.arange(len(count)), count)
            keep = alive[owner]
            owners.append(owner[keep])
            grams.append(_unpack(packed)[keep].astype(np.int64) | (fragment << 32))
        owner, gram = np.concatenate(owners), np.concatenate(grams)
        order = np.lexsort((gram, owner))
        ends = np.concatenate([[0], np.cumsum(np.where(alive, total, 0))]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(gram[order]), mask=pa.array(~alive))
        return pa.Table.from_arrays([pa.array(ids, mask=unnamed == 1), pa.array(sizes), pa.array(keys), lists], schema=schema)

    return run


def _overlaps(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` similar enough: overlaps are counted per fragment and summed per pair."""
    cut = F.transform(
        F.sequence(F.lit(0), F.lit(PAIR_FRAGMENTS - 1)),
        lambda f: F.filter("grams", lambda g: F.pmod(g, F.lit(PAIR_FRAGMENTS)) == f),
    )
    pieces = sets.select("row", "n_shingles", F.posexplode(cut).alias("fragment", "piece"))
    left = pieces.toDF("a", "n_a", "fragment", "piece_a")
    right = pieces.toDF("b", "n_b", "fragment", "piece_b")
    partial = (
        pairs.join(left, "a").join(right, ["b", "fragment"])
        .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("piece_a", "piece_b")).cast("long").alias("common"))
    )
    total = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("common"))
    return total.filter(F.expr(f"100 * common >= {percent} * (n_a + n_b - common)")).select("a", "b")


def _leader_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links of documents to a leader of those with the same smallest, or the same greatest, n-gram.

    The leader has the fewest n-grams of its own, so it is near the text that the others were copied from.
    """
    pairs = None
    for key in (F.array_min("grams"), F.array_max("grams")):
        keyed = sets.select("row", "own", key.alias("key"))
        leaders = keyed.groupBy("key").agg(F.min(F.struct("own", "row")).alias("first")).select("key", F.col("first.row").alias("a"))
        found = keyed.join(leaders, "key").filter("row != a").select("a", F.col("row").alias("b"))
        pairs = found if pairs is None else pairs.union(found)
    return _overlaps(pairs.distinct(), sets, percent)


def _pairs_apart(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs that share an n-gram of both their prefixes and are in different groups.

    Two sets as similar as asked for share one of their first
    ``n - ceil(n * percent / 100) + 1`` n-grams in any global order; rare
    ones come first here.  At the first n-gram that a pair shares, the n-grams
    left from there on bound its overlap.  A list of holders within one group
    gives no pair.  In others, members of its commonest group only meet the rest.
    """
    labelled = sets.join(groups.toDF("row", "label"), "row", "left").withColumn("label", F.coalesce("label", "row"))
    holders = labelled.select("row", "n_shingles", "own", "label", F.posexplode("prefix").alias("at", "gram"))
    holders = holders.withColumn("left", F.col("n_shingles") - F.col("own") - F.col("at")).drop("own", "at")
    mixed = (
        holders.groupBy("gram").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.mode("label").alias("common"))
        .filter("low != high").select("gram", "common")
    )
    holders = holders.join(mixed, "gram")
    one = holders.filter("label != common").select("gram", F.col("row").alias("x"), F.col("label").alias("x_label"), F.col("n_shingles").alias("x_n"), F.col("left").alias("x_left"))
    most = F.least("x_left", "left")
    fits = 100 * most >= percent * (F.col("x_n") + F.col("n_shingles") - most)
    met = one.join(holders, "gram").filter((F.col("x_label") != F.col("label")) & fits)
    return met.select(F.least("x", "row").alias("a"), F.greatest("x", "row").alias("b")).distinct()


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are
    ignored.  A document's set holds the distinct runs of ``width`` words
    (lower-cased A-Z); with fewer words, the whole sequence.  Two documents are
    linked when their Jaccard similarity is at least ``percent`` / 100.
    ``component_id`` is the smallest id reachable by links.  Null texts and
    texts without words have an empty set and no link.  Every row gives one row,
    also with a repeated id.  Rows without an id are linked too, but never name a
    group; a group of such rows only has a null ``component_id``.
    """
    spark = docs.sparkSession
    fragments = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _cut(width, fragments), "batch string, fragment int, sizes binary, grams binary, info binary"
    )
    marked = packed.groupBy("fragment").applyInArrow(_mark_shared, packed.schema)
    rows = cut_lineage(
        marked.groupBy("batch").applyInArrow(_gather(percent), "doc_id long, n_shingles long, set_key long, grams array<long>")
        .withColumn("row", F.monotonically_increasing_id())
    )

    alike = rows.filter("grams is not null")
    classes = alike.groupBy("set_key", "n_shingles").agg(F.min("row").alias("row"), F.min("doc_id").alias("least_id"))
    firsts = alike.join(classes, "row", "left_semi")

    grams = firsts.select("row", F.explode("grams").alias("gram"))
    common = grams.groupBy("gram").agg(F.count("*").alias("holders")).filter("holders > 1")
    ranked = grams.join(common, "gram").groupBy("row").agg(F.sort_array(F.collect_list(F.struct("holders", "gram"))).alias("ranked"))
    spare = F.expr(f"size(ranked) - cast(ceil(n_shingles * {percent} / 100) as int) + 1")
    sets = cut_lineage(
        firsts.select("row", "n_shingles").join(ranked, "row").filter(spare > 0)
        .select("row", "n_shingles", (F.col("n_shingles") - F.size("ranked")).alias("own"), F.col("ranked.gram").alias("grams"), F.slice("ranked.gram", F.lit(1), spare).alias("prefix"))
    )

    near = cut_lineage(_leader_links(sets, percent))
    groups = connected_components(near)
    links = near.union(_overlaps(_pairs_apart(sets, groups, percent), sets, percent))
    named = name_groups(classes, links).select("set_key", "n_shingles", "component_id")
    return (
        rows.select("doc_id", "n_shingles", "set_key").join(named, ["set_key", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: five-word shingles, similarity 0.8 or more."""
    return near_copies(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
