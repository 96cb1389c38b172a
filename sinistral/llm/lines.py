"""Column expressions over the words and lines of a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space, which separates words.
SPACE = " \t\n\x0b\f\r"
_SPACES = r"[\x20\x09-\x0D]+"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated a single time however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text in order: runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, _SPACES), "")


def lines_of(text: Column) -> Column:
    """The lines of a text that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")


def line_key(line: Column) -> Column:
    """A 64-bit hash of a line without its case and outer white space."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(SPACE))))


def window_hashes(words: Column) -> Column:
    """Hashes of all three-word windows in order; empty below three words."""
    hashes = F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
    return F.slice(hashes, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
