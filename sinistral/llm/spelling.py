"""Spelling variants: words one edit away from a much more frequent word.

Letters are hashed to a few symbols, which makes the full one-edit neighbourhood
of a word small enough to write out.  Neighbourhoods are joined with the
reduced vocabulary, and the words behind each match are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sinistral.session import cut_lineage

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
MIN_LETTERS = 5
MIN_COUNT = 3
# A word is a variant of a near word that occurs at least so many times as often.
FORM_RATIO = 2
SYMBOLS = 8
# Keys of neighbours handed back at a time.
BATCH_KEYS = 1 << 18

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BASE = 0x9E3779B97F4A7C15


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: every run of letters of the texts, with A to Z in lower case."""
    raw = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), 0)).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return raw.groupBy(F.translate("word", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n"))


def _symbols() -> tuple[str, str]:
    """Every letter, and the symbol that its hash gives it."""
    letters = _LOWER + "".join(map(chr, range(0xC0, 0x100)))
    return letters, "".join(str(crc32(letter.encode()) % SYMBOLS) for letter in letters)


def neighbour_keys(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of reduced words of one length, a row for each, and which of them are needed.

    A row holds the key of the word, then of all that one replaced or deleted symbol makes of it.
    ``codes`` holds the symbols as numbers from 1.  A key is a polynomial of them modulo 2**64, so a
    neighbour takes constant time however long the word.  Every two neighbours need to meet only once: a
    word reaches those with a greater symbol in one place, and those that lack one symbol.
    """
    words, length = codes.shape
    powers = np.cumprod(np.r_[np.uint64(1), np.full(length, _BASE, np.uint64)])
    terms = codes * powers[:-1]
    whole = terms.sum(1, dtype=np.uint64, keepdims=True)
    symbols = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    replaced = (whole - terms)[:, :, None] + symbols * powers[:-1, None]
    moved = np.zeros((words, length), np.uint64)  # what follows a deleted symbol moves one place down
    np.cumsum(codes[:, 1:] * powers[: length - 1], 1, out=moved[:, 1:])
    deleted = np.cumsum(terms, 1) - terms + moved[:, -1:] - moved
    keys = np.concatenate([whole, replaced.reshape(words, -1), deleted], 1).view(np.int64)
    needed = np.ones(keys.shape, bool)
    needed[:, 1 : 1 + length * SYMBOLS] = (symbols > codes[:, :, None]).reshape(words, -1)
    needed[:, 2 + length * SYMBOLS :] = codes[:, 1:] != codes[:, :-1]  # either of two equal symbols, deleted, leaves the same
    return keys, needed


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in a batch, and the symbols there, of reduced words of one length, a bounded number at a time."""
    reduced = [word.as_py().encode() for word in batch.column("reduced")]
    lengths = np.fromiter(map(len, reduced), np.int64, len(reduced))
    for length in np.unique(lengths):
        places, step = np.flatnonzero(lengths == length), max(1, BATCH_KEYS // int(length * SYMBOLS))
        for low in range(0, len(places), step):
            some = places[low : low + step]
            codes = np.frombuffer(b"".join(reduced[i] for i in some), np.uint8).reshape(len(some), length)
            yield some, codes.astype(np.uint64) - np.uint64(ord("0") - 1)


def _with_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``cell``, the key of the reduced word."""
    for batch in batches:
        cells = np.empty(batch.num_rows, np.int64)
        for places, codes in _blocks(batch):
            powers = np.cumprod(np.r_[np.uint64(1), np.full(codes.shape[1] - 1, _BASE, np.uint64)])
            cells[places] = (codes * powers).sum(1, dtype=np.uint64).view(np.int64)
        yield batch.append_column("cell", pa.array(cells))


def _neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(cell, near)``: every reduced word with itself and each of its neighbours."""
    for batch in batches:
        for _, codes in _blocks(batch):
            keys, needed = neighbour_keys(codes)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(keys[:, 0], needed.sum(1))), pa.array(keys[needed])], ["cell", "near"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: the words exactly one inserted, deleted or replaced letter apart, both ways round.

    ``vocabulary`` has distinct words of :data:`LETTERS` in ``word``, and ``n``.
    """
    reduced = vocabulary.select("word", "n", F.translate("word", *_symbols()).alias("reduced"))
    held = cut_lineage(reduced.mapInArrow(_with_cells, "word string, n long, reduced string, cell long"))
    around = held.select("reduced").distinct().mapInArrow(_neighbourhoods, "cell long, near long")
    # Spark takes the neighbourhoods for a small table; the hint keeps it from broadcasting them.
    words = held.select("word", "n", "cell").hint("shuffle_hash")
    met = around.join(words.toDF("other", "other_n", "near").hint("shuffle_hash"), "near").join(words, "cell")
    pairs = met.filter("word != other").filter(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n")
    return pairs.select("word", "other", "other_n").union(pairs.select("other", "word", "n")).distinct().toDF("word", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where each word ends if its forms are followed.

    Every round doubles the steps taken; a form is at least twice as frequent as its
    word, so a handful of rounds suffice.
    """
    roots = cut_lineage(forms.toDF("word", "root"))
    while True:
        ahead = roots.toDF("root", "next")
        further = cut_lineage(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = further.select("word", "root")
        if further.filter("moved").isEmpty():
            return roots


def group_variants(counts: DataFrame) -> DataFrame:
    """The usual form of every word of a vocabulary with ``word`` and ``n``, its count.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.  ``form`` is
    the most frequent word one edit away (ties: first in code-point order) if it
    occurs at least twice as often, else null.  ``root`` follows forms to the
    last and is the word itself if it has none.  ``n_near`` counts the words one edit away.
    Words are runs of the letters A to Z, a to z and U+00C0 to U+00FF of any length.
    """
    counts = cut_lineage(counts)
    best = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top"))
    joined = counts.join(best, "word", "left").withColumn("form_n", F.when(-F.col("top.less") >= FORM_RATIO * F.col("n"), -F.col("top.less")))
    formed = cut_lineage(
        joined.select("word", F.when(F.col("form_n").isNotNull(), F.col("top.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )
    roots = _roots(formed.filter("form is not null").select("word", "form"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """:func:`group_variants` over all words of at least five letters that occur three times or more in ``docs``.

    ``docs`` needs ``text``; other columns are ignored.  Null and empty texts have no
    words; repeated rows count as often as they occur.
    """
    return group_variants(word_counts(docs).filter((F.length("word") >= MIN_LETTERS) & (F.col("n") >= MIN_COUNT)))
