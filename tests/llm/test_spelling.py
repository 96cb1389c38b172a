"""Spelling variants against all pairs of a small vocabulary that the test builds."""

from __future__ import annotations

import itertools
import random

from sinistral.llm.spelling import group_variants, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def vocabulary():
    rng, counts = random.Random(2), {}
    for _ in range(25):
        word = "".join(rng.choice("abcdeé") for _ in range(rng.randint(5, 9)))
        for _ in range(12):
            counts[word] = rng.choice([3, 6, 12, 12, 25, 50, 100, 200])
            i, how = rng.randrange(len(word)), rng.randrange(3)
            word = word[:i] + ("" if how == 0 else rng.choice("abcdeéÿ")) + word[i + (how < 2) :]
    long = "ab" * 3000
    return {w: n for w, n in counts.items() if w} | {long: 9, long[:40] + "c" + long[41:]: 4, long[1:]: 30}


def test_groups_equal_all_pairs(spark):
    counts = vocabulary()
    near = {w: [] for w in counts}
    for a, b in itertools.combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(ws, key=lambda x: (-counts[x], x)) for w, ws in near.items() if ws}
    forms = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}

    def root(word):
        return root(forms[word]) if word in forms else word

    rows = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r["word"]: tuple(r)[1:] for r in rows} == {w: (forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}
    assert len(rows) == len(counts) and len(forms) > 50


def test_words_of_documents(spark):
    texts = ["Colour, COLOUR colour-colour colour colour", "color color_color", None, "", "tiny tiny tiny Éclair Éclair éclair éclair éclair"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word long")
    found = {r["word"]: (r["form"], r["n"]) for r in spelling_variants(docs).collect()}
    assert found == {"colour": (None, 6), "color": ("colour", 3), "éclair": (None, 3)}
    assert spelling_variants(docs.limit(0)).count() == 0
