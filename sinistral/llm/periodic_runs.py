"""Periodic runs of words: stretches that repeat a shorter sequence at least twice.

Short periods are found by comparing the words with themselves, shifted.
Longer ones come from string synchronising sets: at each dyadic scale, positions are
selected by the hashes of the words around them alone, so equal contexts
hold equal selections, and two nearby selected positions with equal
contexts propose their distance as a period.  Highly periodic regions hold no
selected positions; periods across two of them that touch are proposed from the
regions, which are runs of a smaller scale.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sinistral.llm.tokens import text_bytes

# A run has at least so many words, and at least two periods.
MIN_LENGTH = 12
# The smallest scale: contexts of 2 * 8 words. It covers periods from three to under six times 8 words.
LEAST_SCALE = 8
# Words of texts that are searched in one go.
GROUP_WORDS = 1 << 19

_FOUND = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _pairs_named(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Numbers from 0 for pairs of numbers, equal exactly where the pairs are; -1 for pairs found once."""
    key = first.astype(np.int64) << 32 | second
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    fresh = np.empty(len(key), bool)
    fresh[:1] = True
    np.not_equal(ranked[1:], ranked[:-1], out=fresh[1:])
    number = np.cumsum(fresh) - 1
    once = np.bincount(number)[number] == 1
    names = np.empty(len(key), np.int32)
    names[order] = np.where(once, -1, number)
    return names


def _next_names(names: np.ndarray, width: int) -> np.ndarray:
    """Names of all stretches of ``2 * width`` words from the names of those of ``width``; -1 if found once or cut off."""
    out = np.full(len(names), -1, np.int32)
    at = np.flatnonzero((names[:-width] >= 0) & (names[width:] >= 0)) if len(names) > width else np.empty(0, np.int64)
    out[at] = _pairs_named(names[at], names[at + width])
    return out


def _short_periods(words: np.ndarray, below: int) -> np.ndarray:
    """All runs ``(start, end, period)`` with a period under ``below``, repeats of smaller periods included."""
    found = []
    for period in range(1, min(below, len(words) // 2 + 1)):
        equal = np.flatnonzero(words[period:] == words[:-period])
        if len(equal) < period:
            continue
        breaks = np.flatnonzero(np.diff(equal) != 1)
        starts, ends = equal[np.r_[0, breaks + 1]], equal[np.r_[breaks, len(equal) - 1]] + 1
        long = ends - starts >= period
        found.append(np.stack([starts[long], ends[long] + period, np.full(long.sum(), period)], 1))
    return np.concatenate(found) if found else np.empty((0, 3), np.int64)


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, with its smallest period, sorted by start, then period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


class _Stretches:
    """Names of all stretches of 1, 2, 4, ... words, as far as they are needed."""

    def __init__(self, words: np.ndarray):
        self.levels = [words.astype(np.int32)]

    def level(self, k: int) -> np.ndarray:
        while len(self.levels) <= k:
            self.levels.append(_next_names(self.levels[-1], 1 << (len(self.levels) - 1)))
        return self.levels[k]

    def _walk(self, left: np.ndarray, right: np.ndarray, top: int, ahead: bool) -> np.ndarray:
        """How many words from (``ahead``) or before each left and right position agree."""
        size = len(self.levels[0])
        total = np.zeros(len(left), np.int64)

        def step(k: int, who: np.ndarray) -> np.ndarray:
            names, width = self.level(k), 1 << k
            i, j = (left[who] + total[who], right[who] + total[who]) if ahead else (left[who] - total[who] - width, right[who] - total[who] - width)
            inside = (i >= 0) & (j + width <= size)
            i, j = np.where(inside, i, 0), np.where(inside, j, 0)
            moved = who[inside & (names[i] == names[j]) & (names[i] >= 0)]
            total[moved] += width
            return moved

        who = np.arange(len(left))
        while len(who):
            who = step(top, who)
        for k in range(top - 1, -1, -1):
            step(k, np.arange(len(left)))
        return total

    def runs_through(self, start: np.ndarray, end: np.ndarray, period: np.ndarray, top: int) -> np.ndarray:
        """The maximal stretches with ``period`` at least two periods long; words from ``start`` to ``end`` are known to return after it."""
        first = start - self._walk(start, start + period, top, False)
        last = end + self._walk(end, end + period, top, True) + period
        return np.stack([first, last, period], 1)[last - first >= 2 * period]


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` successive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def synchronising_set(names: np.ndarray, periodic: np.ndarray, scale: int) -> np.ndarray:
    """Positions whose choice depends only on the ``2 * scale`` words from there on.

    ``names`` tells equal stretches of ``scale`` words, ``periodic`` marks the starts of those with a period of at
    most a third of it.  A position is chosen if the least hash among
    the other stretches that start up to ``scale`` words later is at either end.
    """
    none = np.uint64(2**64 - 1)
    mixed = (names.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = np.where(periodic, none, mixed)
    if len(hashes) <= scale:
        return np.empty(0, np.int64)
    least = _window_minima(hashes, scale + 1)
    ends = (hashes[:-scale] == least) | (hashes[scale:] == least)
    return np.flatnonzero(ends & (least != none))


def _context_pairs(at: np.ndarray, contexts: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """``(position, distance)`` of selected positions with equal contexts, ``low`` to under ``high`` words apart."""
    known = contexts >= 0
    at, contexts = at[known], contexts[known]
    order = np.lexsort((at, contexts))
    at, contexts = at[order], contexts[order]
    places, distances, ahead = [], [], 1
    while ahead < len(at):
        apart = at[ahead:] - at[:-ahead]
        near = (contexts[ahead:] == contexts[:-ahead]) & (apart < high)
        if not near.any():
            break
        wanted = near & (apart >= low)
        places.append(at[:-ahead][wanted])
        distances.append(apart[wanted])
        ahead += 1
    return (np.concatenate(places), np.concatenate(distances)) if places else (np.empty(0, np.int64), np.empty(0, np.int64))


def _touching_regions(runs: np.ndarray, texts: _Stretches) -> np.ndarray:
    """``(start, end, period)`` proposed by runs of one period that touch and repeat the same words.

    No selected position tells the periods of a run whose halves lie in two such runs.
    """
    by_period = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    one, two = by_period[:-1], by_period[1:]
    touching = (one[:, 2] == two[:, 2]) & (one[:, 1] >= two[:, 0])
    found = [np.empty((0, 3), np.int64)]
    for (b1, e1, p), (b2, e2, _) in zip(one[touching], two[touching]):
        k = int(p).bit_length() - 1
        names, rest = texts.level(k), p - (1 << k)
        same = np.flatnonzero((names[b1 : b1 + p] == names[b2]) & (names[b1 + rest : b1 + rest + p] == names[b2 + rest]))
        if len(same):
            period = np.arange(p + (b2 - b1 - same[0]) % p, (e2 - b1) // 2 + 1, p)
            start, end = np.maximum(b1, b2 - period), np.minimum(e1, e2 - period)
            found.append(np.stack([start, end, period], 1)[end > start])
    return np.concatenate(found)


def _texts_with_repeats(limits: np.ndarray, names: np.ndarray, least: int) -> np.ndarray:
    """Which texts hold a stretch of ``least`` positions that all start repeated words."""
    known = np.r_[0, np.cumsum(names >= 0)]
    full = np.flatnonzero(known[least:] - known[:-least] == least)
    held = np.zeros(len(limits) - 1, bool)
    held[np.searchsorted(limits, full, "right") - 1] = True
    return held


def find_runs(words: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """All runs ``(start, end, period)`` of texts laid end to end, with no word number in two of them.

    ``limits`` holds the start of every text and the end of the last.  Rows are sorted by start, then period.
    """
    direct = 3 * LEAST_SCALE
    runs = _smallest_periods(_short_periods(words, direct))
    # A longer period repeats a stretch of at least three times the least scale; texts without one are left out from here on.
    names, width = words.astype(np.int32), 1
    while width < LEAST_SCALE:
        names = _next_names(names, width)
        width *= 2
    open_texts = np.flatnonzero(_texts_with_repeats(limits, names, 2 * LEAST_SCALE + 1)) if len(words) >= 2 * direct else []
    if len(open_texts):
        kept = np.concatenate([np.arange(limits[t], limits[t + 1]) for t in open_texts])
        place = np.full(len(words) + 1, -1)
        place[kept] = np.arange(len(kept))
        inner = runs[place[runs[:, 0]] >= 0]
        inner = np.stack([place[inner[:, 0]], place[inner[:, 1] - 1] + 1, inner[:, 2]], 1)
        more = _long_periods(words[kept], inner, int(np.diff(limits)[open_texts].max()))
        more = np.stack([kept[more[:, 0]], kept[more[:, 1] - 1] + 1, more[:, 2]], 1)
        runs = _smallest_periods(np.concatenate([runs, more]))
    return runs[runs[:, 1] - runs[:, 0] >= MIN_LENGTH]


def _long_periods(words: np.ndarray, runs: np.ndarray, longest_text: int) -> np.ndarray:
    """``runs``, which hold all periods under three times the least scale, and those of all longer periods."""
    texts = _Stretches(words)
    scale, k = LEAST_SCALE, LEAST_SCALE.bit_length() - 1
    while 6 * scale <= longest_text:
        names = texts.level(k)
        if not (names >= 0).any():
            break
        # Regions whose period is first small at this scale.
        flat = runs[(3 * runs[:, 2] <= scale) & ((6 * runs[:, 2] > scale) | (scale == LEAST_SCALE))]
        across = _touching_regions(flat, texts)
        flat = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
        periodic = np.zeros(len(words) + 1, np.int64)
        np.add.at(periodic, flat[:, 0], 1)
        np.add.at(periodic, flat[:, 1] - scale + 1, -1)
        chosen = synchronising_set(names, np.cumsum(periodic)[:-1] > 0, scale)
        at, period = _context_pairs(chosen, texts.level(k + 1)[chosen], 3 * scale, 6 * scale)
        # Pairs of one distance with overlapping contexts lie in one run.
        order = np.lexsort((at, period))
        at, period = at[order], period[order]
        first = np.ones(len(at), bool)
        first[1:] = (np.diff(period) != 0) | (np.diff(at) > 2 * scale)
        last = np.append(first[1:], True)[: len(at)]
        proposed = np.concatenate([across, np.stack([at[first], at[last] + 2 * scale, period[first]], 1)])
        runs = _smallest_periods(np.concatenate([runs, texts.runs_through(*proposed.T, k + 1)]))
        scale, k = 2 * scale, k + 1
    return runs


def _search(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, bytes]]:
    """``(runs, collapsed)`` of each text, given as its words; a run is ``(start, length, period)``."""
    fresh, numbers = count(), []
    for words in texts:
        numbers.append(np.fromiter(map(defaultdict(fresh.__next__).__getitem__, words), np.int64, len(words)))
    limits = np.cumsum([0, *map(len, texts)])
    runs = find_runs(np.concatenate(numbers), limits)
    for words, start, low, high in zip(texts, limits, *np.searchsorted(runs[:, 0], (limits[:-1], limits[1:]))):
        own = runs[low:high].copy()
        if len(own):
            own[:, :2] -= start
            marks = np.zeros(len(words) + 1, np.int64)
            np.add.at(marks, own[:, 0] + own[:, 2], 1)
            np.add.at(marks, own[:, 1], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(marks[:-1]) == 0)]
            own[:, 1] -= own[:, 0]
        yield own, b" ".join(words)


def _groups(texts: Iterable[bytes]) -> Iterator[list[list[bytes]]]:
    """Successive texts, split into words, in groups of bounded size or of one text."""
    group, size = [], 0
    for text in texts:
        group.append(text.split())
        size += len(group[-1])
        if size >= GROUP_WORDS:
            yield group
            group, size = [], 0
    if group:
        yield group


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``runs`` of every document, and its text ``collapsed`` to one period of each.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are
    separated by ASCII white space and numbered from 0.  A run is a stretch of at least
    12 words and two periods that no neighbouring word extends; ``period`` is its
    smallest one.  Runs are sorted by ``start``, then ``period``, and may overlap.  ``collapsed``
    holds the words that no run repeats from its first period, joined by single spaces.
    A null or empty text has no runs and collapses to an empty one.  Every row gives
    one row, also with a null or repeated id.
    """
    read = docs.select("doc_id", "text")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for group in _groups(text_bytes(batch.column(1))):
                found = list(_search(group))
                spans = np.concatenate([runs for runs, _ in found])
                each = pa.StructArray.from_arrays([pa.array(column) for column in spans.T], ["start", "length", "period"])
                runs = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(runs) for runs, _ in found)]), pa.int32()), each)
                collapsed = pa.array([text for _, text in found], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(group)), runs, collapsed], ["doc_id", "runs", "collapsed"])
                done += len(group)

    return read.mapInArrow(search, f"doc_id {read.schema['doc_id'].dataType.simpleString()}, {_FOUND}")


def run_digest(docs: DataFrame) -> DataFrame:
    """What :func:`collapse_runs` finds in every document, in one short row.

    ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` (a thousand times its
    length in periods, rounded down) of the longest run, of equal ones the first, then that of
    the smallest period, or nulls; ``runs_sha256`` over the lines ``start,length,period`` of all
    runs, and ``collapsed_sha256`` over the collapsed text.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    line = lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))
    found = collapse_runs(docs).select("doc_id", "runs", "collapsed", longest.alias("top"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.before")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.shorter")).alias("period"),
        F.expr("1000 * top.length div -top.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
