"""Packing of tokenised documents into training sequences of a fixed length by best-two-fit."""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sinistral.llm.tokens import encoder, read_vocabulary, text_bytes
from sinistral.session import cut_lineage

SEQUENCE_TOKENS = 4096
# Token that ends every document.
END_ID = 1
# Pieces packed together by one task, on average.  Only the last sequences of a group can be half empty.
GROUP_PIECES = 16_384


def document_pieces(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, vocabulary_path: str | None = None) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's ids and an end token, cut only beyond ``capacity``."""
    vocabulary = read_vocabulary(vocabulary_path)
    end = END_ID.to_bytes(4, "little")
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode_all
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(text_bytes(batch.column(1)))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of each piece.

    A bin takes the largest piece left that fits until none does.  Its smallest
    piece then gives way to two pieces left, if they fill the bin more tightly.
    """
    waiting: dict[int, list[int]] = {}
    for i in np.argsort(-lengths, kind="stable").tolist():
        waiting.setdefault(int(lengths[i]), []).append(i)
    sizes = sum(1 << s for s in waiting)  # bit s is set while a piece of that size waits

    def take(size: int) -> int:
        nonlocal sizes
        i = waiting[size].pop()
        if not waiting[size]:
            sizes ^= 1 << size
        return i

    def largest(room: int) -> int:
        return (sizes & ((2 << room) - 1)).bit_length() - 1 if room > 0 else -1

    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while sizes:
        held, room = [], capacity
        while (size := largest(room)) > 0:
            held.append((size, take(size)))
            room -= size
        if room and sizes:
            small, last = held[-1]
            space, best, pair = room + small, small, None
            first = largest(space - 1)
            while first > 0 and 2 * first > best and best < space:
                second = largest(min(first, space - first))
                if second == first and len(waiting[first]) < 2:
                    second = largest(first - 1)
                if second > 0 and first + second > best:
                    best, pair = first + second, (first, second)
                first = largest(first - 1)
            if pair:
                held.pop()
                held += [(size, take(size)) for size in pair]
                waiting[small].append(last)
                sizes |= 1 << small
        at = 0
        for size, i in held:
            bins[i], offsets[i] = number, at
            at += size
        number += 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` (long) and ``offset`` (long) to every piece (``length`` from 1 to ``capacity``).

    Pieces are dealt by a hash of their number in the table, whatever their ids, into groups of about :data:`GROUP_PIECES`, packed
    one group at a time.  Offsets of a sequence run from 0 without gaps.  An
    empty table gives no rows.
    """
    pieces = cut_lineage(pieces)
    groups = max(1, math.ceil(pieces.count() / GROUP_PIECES))
    names = pieces.columns

    def pack_group(table: pa.Table) -> pa.Table:
        bins, offsets = best_two_fit(table.column("length").to_numpy(), capacity)
        sequences = (table.column("_group")[0].as_py() << 32) + bins
        return table.select(names).append_column("sequence_id", pa.array(sequences)).append_column("offset", pa.array(offsets))

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return dealt.groupBy("_group").applyInArrow(pack_group, schema)


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, vocabulary_path: str | None = None) -> DataFrame:
    """Every document's pieces with their places in sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    A null or empty text is one piece with only the end token.  Repeated rows
    are packed as often as they occur.
    """
    return pack(document_pieces(docs, capacity, vocabulary_path), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
