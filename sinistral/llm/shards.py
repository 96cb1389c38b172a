"""Sharding by balanced label propagation: copies of a text move together while shards stay even."""

from __future__ import annotations

import itertools
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sinistral.session import cut_lineage

SHARDS = 40
ROUNDS = 6
# Room in a shard above its even share while documents move; the final placing takes it back.
ROOM = 0.5
# Groups below this share of a shard are placed in batches, so that a bounded number of places is chosen.
BATCHES = 100


def _uniform(*columns: str | int) -> F.Column:
    """A repeatable value from 0 to 1 per row."""
    return F.pmod(F.xxhash64(*[F.lit(c) if isinstance(c, int) else F.col(c) for c in columns]), F.lit(1 << 30)) / float(1 << 30)


def propagate(members: DataFrame, loads: DataFrame, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """Move linked rows towards the shard that most of their neighbours are in.

    ``members`` has ``row`` (unique), ``group`` (rows of a group are neighbours of each
    other) and ``shard``; ``loads`` has the rows of each shard that never move.
    In a round every row outside its group's commonest shard asks to move there,
    and a shard takes as many as its quota has room for, by hash.  Shards with
    room come before full ones, so no group waits for a full shard; a hash
    breaks ties.
    """
    still = {r["shard"]: r["n"] for r in loads.collect()}
    for turn in range(rounds):
        held = [still.get(s, 0) for s in range(shards)]
        for r in members.groupBy("shard").agg(F.count("*").alias("n")).collect():
            held[r["shard"]] += r["n"]
        most = (1 + ROOM) * sum(held) / shards
        has_room = F.get(F.array(*[F.lit(n < most) for n in held]), F.col("shard"))
        per_shard = members.groupBy("group", "shard").agg(F.count("*").alias("n"))
        rank = F.struct(has_room.alias("room"), "n", _uniform("group", "shard", turn).alias("tie"), "shard")
        goal = per_shard.groupBy("group").agg(F.max(rank).alias("top")).select("group", F.col("top.shard").alias("goal"))
        asked = members.join(goal, "group")
        wish, leave = [0] * shards, [0] * shards
        for r in asked.filter("shard != goal").groupBy("shard", "goal").agg(F.count("*").alias("n")).collect():  # shards squared rows at most
            wish[r["goal"]] += r["n"]
            leave[r["shard"]] += r["n"]
        if not any(wish):
            break
        share = [min(1.0, max(0.0, most - held[s] + leave[s] / 2) / max(1, wish[s])) for s in range(shards)]
        moves = (F.col("shard") != F.col("goal")) & (_uniform("row", turn) < F.get(F.array(*map(F.lit, share)), F.col("goal")))
        members = cut_lineage(asked.select("row", "group", F.when(moves, F.col("goal")).otherwise(F.col("shard")).alias("shard")))
    return members


def place(parts: list[tuple[int, int, int]], large: list[int], rooms: list[int]) -> tuple[list[int | None], list[tuple[int, int]]]:
    """A shard for every part ``(goal, part, rows)``, or None where none has room; and ``(shard, rows)`` left for other rows.

    The ``large`` groups take the first of these spans, whole shards as far as
    possible.  A part goes to its goal, or to the emptiest shard if that is too full.
    """
    rooms, spans = list(rooms), []
    for n in large:
        while n:
            s = max(range(len(rooms)), key=rooms.__getitem__)
            spans.append((s, min(n, rooms[s])))
            rooms[s], n = rooms[s] - spans[-1][1], n - spans[-1][1]
    chosen: list[int | None] = [None] * len(parts)
    for i in sorted(range(len(parts)), key=lambda i: (-parts[i][2], parts[i])):
        goal, _, n = parts[i]
        s = goal if rooms[goal] >= n else max(range(len(rooms)), key=rooms.__getitem__)
        if rooms[s] >= n:
            chosen[i], rooms[s] = s, rooms[s] - n
    return chosen, spans + sorted(enumerate(rooms), key=lambda room: -room[1])


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``_rank``, the place of each row in the given order, from 0.

    Rows are sorted by range over all tasks and numbered within each range; only
    the number of rows per range is summed across tasks.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    placed = cut_lineage(placed.withColumn("_at", F.monotonically_increasing_id()))
    placed = placed.withColumns({"_range": F.shiftright("_at", 33), "_at": F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))})
    sizes = placed.groupBy("_range").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return placed.join(F.broadcast(starts), "_range").withColumn("_rank", F.col("_start") + F.col("_at")).drop("_range", "_at", "_start")


def _span_at(rank: str, ends: list[int]) -> F.Column:
    """Index of the span that holds a rank; ``ends`` has the rank after each span."""
    return F.size(F.filter(F.array(*[F.lit(end) for end in ends]), lambda end: end <= F.col(rank)))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``(doc_id, size, text_crc32, law, shard, slot, grown_shard)`` for every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null and repeated ids are allowed.  Documents with equal texts are
    linked.  They start scattered and move together by :func:`propagate`.  Each group then
    stays whole in the shard that most of it reached, or in one with room, and single rows
    fill up the shards, so row counts differ by one at most (law ``rows``).  ``size`` is the text's UTF-8 bytes plus 16, ``slot`` numbers a
    shard's rows from 0, ``grown_shard`` is null.  Null texts are linked with empty
    ones, and have their checksum.  Only a group that no
    shard has room for is split; one larger than a shard fills whole shards first.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = cut_lineage(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("doc_id").cast("long"),
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
            F.pmod(F.xxhash64("doc_id", text), F.lit(shards)).cast("int").alias("shard"),
        )
    )
    total = rows.count()
    starts = [-(-s * total // shards) for s in range(shards + 1)]
    rooms = [end - start for start, end in zip(starts, starts[1:])]
    groups = cut_lineage(rows.groupBy("group").agg(F.count("*").alias("n")).filter("n > 1"))
    # Fewer than ``shards`` groups can be larger than every shard.
    large = {r["group"]: r["n"] for r in groups.filter(F.col("n") > max(rooms)).orderBy("group").collect()}
    linked = cut_lineage(rows.select("row", "group", "shard").join(groups.filter(F.col("n") <= max(rooms)).select("group"), "group"))
    alone = rows.filter(~F.col("group").isin(list(large))).groupBy("shard").agg(F.count("*").alias("n")).join(linked.groupBy("shard").agg(F.count("*").alias("m")), "shard", "left")
    moved = propagate(linked, alone.select("shard", (F.col("n") - F.coalesce("m", F.lit(0))).alias("n")), shards)

    reached = moved.groupBy("group", "shard").agg(F.count("*").alias("n")).groupBy("group").agg(F.max(F.struct("n", "shard"))["shard"].alias("goal"), F.sum("n").alias("n"))
    part = F.when(F.col("n") * BATCHES >= max(rooms), F.col("group")).otherwise(F.pmod("group", F.lit(BATCHES)))
    reached = cut_lineage(reached.withColumn("part", part))
    # At most ``shards * BATCHES`` parts of each kind.
    parts = [tuple(r) for r in reached.groupBy("goal", "part").agg(F.sum("n").alias("n")).collect()]
    chosen, spans = place(parts, list(large.values()), rooms)
    homes = rows.sparkSession.createDataFrame([(*p[:2], s) for p, s in zip(parts, chosen)], "goal int, part long, home int")
    homes = reached.join(F.broadcast(homes), ["goal", "part"]).select("group", "home", F.lit(1).alias("turn"))
    settled = cut_lineage(rows.drop("shard").join(homes, "group", "left"))
    turn = F.when(F.col("group").isin(list(large)), 0).otherwise(F.coalesce("turn", F.lit(2)))
    loose = numbered(settled.filter("home is null").withColumn("turn", turn), ["turn", "group", "row"])
    ends = list(itertools.accumulate(n for _, n in spans))
    loose = loose.withColumn("home", F.get(F.array(*[F.lit(s) for s, _ in spans]), _span_at("_rank", ends))).drop("_rank")
    final = numbered(settled.filter("home is not null").unionByName(loose), ["home", "group", "row"])
    slot = F.col("_rank") - F.get(F.array(*[F.lit(start).cast("long") for start in starts]), F.col("home"))
    return final.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("home").alias("shard"), slot.alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table in 40 shards."""
    return shard_documents(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
