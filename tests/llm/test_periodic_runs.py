"""Periodic runs against brute force on word sequences that the tests build."""

from __future__ import annotations

import random

import numpy as np

from sinistral.llm.periodic_runs import collapse_runs, find_runs, run_digest


def all_runs(words):
    """``(start, end, period)`` of every run, by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start >= max(period, 12 - period):
                found.setdefault((start, i + period), period)
            i += 1
    return sorted((s, e, p) for (s, e), p in found.items())


def nested(rng, depth):
    """A sequence with repeats inside repeats."""
    if depth == 0 or rng.random() < 0.25:
        return [rng.randrange(3) for _ in range(rng.randint(1, 30))]
    part = nested(rng, depth - 1)
    return (part * 6)[: int(len(part) * rng.uniform(1.5, 5))] if rng.random() < 0.6 else part + nested(rng, depth - 1)


def sequences():
    a, b = [0], [0, 1]
    while len(b) < 600:
        a, b = b, b + a
    yield from ([], [0], [0] * 300, b, [0, 1] * 60 + [1, 0] * 60, [0] * 100 + [1] + [0] * 100, [i % 97 for i in range(300)])
    yield from (([0, 1] * k + [0]) * m + [1] * j for k in (3, 20, 60) for m in (2, 3) for j in (0, 1))
    rng = random.Random(4)
    yield from (nested(rng, rng.randint(1, 6))[:600] for _ in range(150))


def test_runs_of_many_texts_equal_brute_force():
    words, limits, want = [], [0], []
    for number, text in enumerate(sequences()):
        want += [(s + limits[-1], e + limits[-1], p) for s, e, p in all_runs(text)]
        words += [1000 * number + w for w in text]
        limits.append(len(words))
    want.sort(key=lambda run: (run[0], run[2]))
    assert sum(p >= 24 for _, _, p in want) > 100
    assert [tuple(run) for run in find_runs(np.array(words), np.array(limits)).tolist()] == want


def test_collapsed_documents(spark):
    texts = [None, "", " \n", "a b\tc", "x " + "a b c d\n" * 4 + "e", "one " * 11, "one " * 12]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "one " * 12, 0)], "doc_id long, text string, runs long")
    found = {r["doc_id"]: ([tuple(run) for run in r["runs"]], r["collapsed"]) for r in collapse_runs(docs).collect()}
    assert found == {
        0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([], "a b c"), 4: ([(1, 16, 4)], "x a b c d e"),
        5: ([], " ".join(["one"] * 11)), 6: ([(0, 12, 1)], "one"), None: ([(0, 12, 1)], "one"),
    }
    digest = {r["doc_id"]: tuple(r)[1:6] for r in run_digest(docs).collect()}
    assert digest[4] == (1, 1, 16, 4, 4000) and digest[0] == (0, None, None, None, None)
    assert collapse_runs(docs.limit(0)).count() == 0
