"""Corpus operators on small rows that the tests build, against brute force and round trips."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sinistral.llm import language, length_histogram, line_spread, mixing, near_copies, packing, quality_rules, shards, urls, vectors

DOCS = "doc_id long, text string, source string, label string, shard int, `group` string, component_id long"


def documents(spark, texts):
    """Rows with a null in every other column, and names that operators use inside."""
    return spark.createDataFrame([(i, t, f"s{i % 12}", None, None, None, None) for i, t in enumerate(texts)], DOCS)


def words(rng, n):
    return [rng.choice("abcdefgh") * rng.randint(1, 3) + str(rng.randint(0, 99)) for _ in range(n)]


def edited_texts():
    rng, texts = random.Random(5), [None, "", " \n", "one two", "ONE two", "one two three"]
    for _ in range(6):
        base = words(rng, 80)
        for edits in (0, 0, 1, 1, 2, 3, 5, 8):
            copy = list(base)
            for at in rng.sample(range(80), edits):
                copy[at] = f"edit{rng.randint(0, 10**6)}"
            texts.append(" ".join(copy))
    return texts + [" ".join(words(rng, 30_000))]


def test_near_copies_equal_brute_force(spark):
    texts = edited_texts()
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for i, j in itertools.combinations(range(len(sets)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    found = near_copies.near_copies(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(20, 16))
    near = np.concatenate([base + rng.normal(size=base.shape) * s for s in (0.0, 0.15, 0.25, 0.3)] + [base[:3]])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(near)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0]]
    df = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    found = {r["vec_id"]: r for r in vectors.near_vectors(df).collect()}
    assert [found[i]["n_links"] for i in range(len(near))] == links.tolist()
    assert all(found[1000 + i]["n_links"] == 0 and found[1000 + i]["kept"] for i in range(len(odd)))


def test_packing_is_gapless_and_whole(spark):
    rows = packing.pack_documents(documents(spark, edited_texts() + ["word " * n for n in range(1, 3000, 50)])).toPandas()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 4096 and (sequence.offset == sequence.length.cumsum() - sequence.length).all()
    assert rows.sequence_id.nunique() <= rows.length.sum() / 4096 + 2
    assert rows[rows.doc_id == 0].length.tolist() == [1]


def test_two_smaller_pieces_replace_the_smallest():
    bins, _ = packing.best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert bins[0] == bins[2] == bins[3] != bins[1]


def test_context_limits_equal_direct_sums(spark):
    lengths = [0, 0, 3, 5, 5, 4096, 9000]
    rows = length_histogram.context_limits(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()
    assert {r["context_limit"]: (r["docs_over"], r["tokens_kept"]) for r in rows} == {
        n: (sum(x > n for x in lengths), sum(min(x, n) for x in lengths)) for n in set(lengths)
    }


def test_boilerplate_goes_but_copied_texts_stay(spark):
    rng = random.Random(1)
    # Invented pages: each has its own text and one shared footer; the copies share everything.
    pages = [" ".join(words(rng, 60)) + "\nAll rights reserved" for _ in range(36)]
    copied = "\n".join(" ".join(words(rng, 30)) for _ in range(3))
    docs = documents(spark, pages + [copied] * 24 + [None, ""])
    found = {r["doc_id"]: r for r in line_spread.remove_boilerplate(docs).collect()}
    assert all(found[i]["text"] == pages[i].split("\n")[0] and found[i]["lines_removed"] == 1 for i in range(36))
    assert all(found[i]["text"] == copied for i in range(36, 60)) and found[60]["text"] is None
    kept = {r["doc_id"] for r in quality_rules.judge(docs.withColumn("source", F.lit("one"))).filter("kept").collect()}
    assert kept == set(range(60))


def test_document_of_host_lines_only_is_depleted(spark):
    rng = random.Random(2)
    shared = " ".join(words(rng, 100))
    docs = documents(spark, [shared + "\n" + " ".join(words(rng, n)) for n in [150] * 20 + [5]]).withColumn("source", F.lit(None).cast("string"))
    assert [r["doc_id"] for r in quality_rules.judge(docs).filter("not kept").collect()] == [20]


def test_footer_goes_although_a_copied_text_has_it(spark):
    rng = random.Random(6)
    # Invented pages with one footer; one text with it is copied far more often than there are other pages.
    pages = [" ".join(words(rng, 60)) for _ in range(40)]
    copied = "\n".join(" ".join(words(rng, 30)) for _ in range(3))
    docs = documents(spark, [text + "\nAll rights reserved" for text in pages + [copied] * 120])
    assert [r["text"] for r in line_spread.remove_boilerplate(docs).orderBy("doc_id").collect()] == pages + [copied] * 120


@pytest.mark.parametrize("own", [0, 5, 7, 12])
def test_template_pages_are_depleted_whatever_they_add(spark, own):
    rng = random.Random(own)
    # Invented pages of one template on as many sites, with a few words of their own.
    template = [" ".join(words(rng, 40)) for _ in range(5)]
    pages = ["\n".join([f"x{i}" * (own == 0)] + template + [" ".join(words(rng, own))]) for i in range(60)]
    docs = documents(spark, pages)
    verdicts = quality_rules.judge(docs.withColumn("source", F.lit("one"))).collect()
    assert {(r["n_host_words"], r["kept"]) for r in verdicts} == {(200, False)}
    left = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in line_spread.remove_boilerplate(docs).collect()}
    assert left == {i: (page.split("\n")[0] + "\n" + page.split("\n")[-1], 5) for i, page in enumerate(pages)}


def test_lines_are_counted_by_distinct_documents_and_sites(spark):
    rng = random.Random(9)
    lines = [f"Line {i}" for i in range(30)]
    # Invented pages: line i is on i sites or so, some of them in several documents, with other case and spaces.
    texts, sites = [], []
    for i in range(240):
        some = [line for n, line in enumerate(lines) if i % 24 < n and rng.random() < 0.7]
        texts.append("\n".join([" ".join(words(rng, 3)), *(rng.choice([x, x.upper(), f" {x}\t"]) for x in some), "", *some[:1]]))
        sites.append(f"s{i % 24}")
    texts += texts[:20] * 3
    sites += [f"t{i}" for i in range(60)]
    docs = spark.createDataFrame([(i, t, s, 1, 2, 3) for i, (t, s) in enumerate(zip(texts, sites))], "doc_id long, text string, source string, row int, found int, line int")
    first = {t: min(s for u, s in zip(texts, sites) if u == t) for t in texts}
    on = {}
    for text, site in first.items():
        for line in {x.strip().lower() for x in text.split("\n")} - {""}:
            on.setdefault(line, set()).add(site)
    assert {len(s) for s in on.values()} >= {9, 10, 11}
    wide = {line for line, s in on.items() if len(s) >= 10}
    left = line_spread.remove_boilerplate(docs).collect()
    assert {r["doc_id"]: r["text"] for r in left} == {i: "\n".join(x for x in t.split("\n") if x.strip().lower() not in wide) for i, t in enumerate(texts)}
    assert {(r["row"], r["found"], r["line"]) for r in left} == {(1, 2, 3)}

    one = quality_rules.judge(docs.withColumn("source", F.lit("one"))).collect()
    held = {line: sum(line in {x.strip().lower() for x in t.split("\n")} for t in set(texts)) for line in on}
    assert {r["doc_id"]: r["n_host_words"] for r in one} == {i: sum(len(x.split()) for x in t.split("\n") if held.get(x.strip().lower(), 0) > 10) for i, t in enumerate(texts)}


def test_base_counts_equal_plain_ones(spark):
    rng = random.Random(12)
    texts = [None, "", " \n\t", "a|b <c>\n a|b <c>\n\n a|b <c>", "x y z " * 40, "é # \u00a0ü"]
    texts += [" ".join(rng.choice("ab#") + rng.choice(["", "\n"]) for _ in range(rng.randint(1, 90))) for _ in range(60)]
    want = {}
    for i, text in enumerate(texts):
        w, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
        windows = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        covered = {k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(3)}
        failed = len(w) < 50 or 100 * len(covered) > 50 * len(w)
        want[i] = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered), failed)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in quality_rules.judge(documents(spark, texts)).collect()} == want


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [f"text {i // 4}" for i in range(400)] + ["hot"] * 200 + [None, ""]
    rows = shards.shard_documents(documents(spark, texts), 10).toPandas()
    sizes = rows.groupby("shard").slot.agg(["size", "max", "nunique"])
    assert sizes["size"].max() - sizes["size"].min() <= 1 and (sizes["max"] + 1 == sizes["size"]).all() and (sizes["nunique"] == sizes["size"]).all()
    assert (rows[rows.doc_id < 400].groupby("text_crc32").shard.nunique() == 1).sum() >= 75


def test_groups_that_fit_a_shard_stay_whole(spark):
    texts = [f"copied {i % 5}" for i in range(5 * 60)] + [f"pair {i // 2}" for i in range(200)] + [f"single {i}" for i in range(500)]
    rows = shards.shard_documents(documents(spark, texts), 10).toPandas()
    assert (rows.groupby("shard").size() == 100).all() and (rows.groupby("text_crc32").shard.nunique() == 1).all()


def test_url_rules_and_likelihood(spark):
    cases = [("http://A.net/x?q", "a.net", "/x", "net/"), ("https://m.example.net/en/1#t", "m.example.net", "/en/1", "example.net/en/"),
             ("http://b.net", "b.net", "", None), ("http://notexample.com/de/", "notexample.com", "/de/", None), ("x", "", "", None), (None, "", "", None)]
    spam = [f"http://cheap{i}.net/pills{i}" for i in range(60)] + [f"http://news{i}.org/fr/{i}" for i in range(60)]
    rows = [(i, u) for i, u in enumerate([c[0] for c in cases] + spam + ["http://cheap7.com/pills9", "http://news8.info/fr/5"])]
    found = {r["page_id"]: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert [(found[i]["host"], found[i]["path"], found[i]["rule"]) for i in range(6)] == [c[1:] for c in cases]
    assert (found[len(rows) - 2]["verdict"], found[len(rows) - 1]["verdict"]) == ("block", "allow")


def test_address_models_count_every_context(spark):
    rng = random.Random(8)
    # Invented addresses with far more different runs of bytes than a small table could keep apart.
    rows = [(i % 2, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=60))) for i in range(3000)]
    model = urls.fit(spark.createDataFrame(rows, "kind int, address string"))
    runs = [{a[i : i + n] for _, a in rows for i in range(61 - n)} for n in range(1, 6)]
    # Each order has its contexts, which a byte follows, and its contexts with that byte.
    contexts = [{a[i : i + n] for _, a in rows for i in range(60 - n)} for n in range(5)]
    assert len(model.keys) == sum(map(len, runs)) + sum(map(len, contexts))
    assert model.sightings.sum() == 2 * sum(3000 * (60 - n) for n in range(5))


def test_languages_and_domains_are_told_apart(spark):
    rng = random.Random(4)
    text = lambda stems: " ".join(rng.choice(stems) + rng.choice(stems) for _ in range(80))
    rows = [(i, "xx" if i % 2 else "yy", text(["ka", "ri", "no"] if i % 2 else ["sch", "ung", "ein"])) for i in range(80)]
    labelled = spark.createDataFrame(rows, "id long, label string, text string")
    docs = labelled.select(F.col("id").alias("doc_id"), "text").union(spark.createDataFrame([(900, None), (901, "12 !")], "doc_id long, text string"))
    model = language.fit(labelled.filter("id < 60"))
    found = {r["doc_id"]: r["lang_pred"] for r in language.predict(docs, model).collect()}
    assert all(found[i] == label for i, label, _ in rows) and found[900] == found[901] == "und"
    rates = mixing.mixing_rates(docs, labelled.filter("id < 60").select("id", "label"), {"xx": 0.5}).toPandas()
    for domain, target in (("xx", 0.5), ("yy", 1.0)):
        tokens = rates.tokens * rates.shares.map(lambda s: s[domain])
        assert (tokens * rates.rate).sum() / tokens.sum() == pytest.approx(target, abs=0.01)


def test_rates_come_as_near_to_the_targets_as_any(spark):
    rng = np.random.default_rng(3)
    cases = [(rng.dirichlet([0.6] * 3, 60), t) for t in ([0.5, 1.0, 1.2], [0.0, 2.0, 0.1])]
    cases.append((np.full((5, 2), 0.5), [0.5, 1.5]))
    for shares, targets in cases:
        tokens = rng.integers(1, 900, len(shares))
        held = shares * tokens[:, None] / (shares * tokens[:, None]).sum(0)
        rates = np.ones(len(shares))
        for _ in range(50_000):  # plain projected gradient, far beyond need
            rates = np.maximum(0, rates - shares @ (rates @ held - targets))
        members = spark.createDataFrame([(int(t), s.tolist()) for t, s in zip(tokens, shares)], "tokens long, shares array<double>")
        rated, gaps = mixing.fit_rates(members, targets)
        found = np.array([r["rate"] for r in rated.collect()])
        assert found.min() >= 0 and found @ held - targets == pytest.approx(gaps, abs=1e-9)
        assert gaps == pytest.approx(rates @ held - targets, abs=0.02)


def test_null_and_repeated_ids_give_one_row_each(spark):
    text, large = " ".join(f"w{i}" for i in range(200)), 2**60 + 1
    rows = [(1, text), (1, text), (1, "another text"), (2, text + " x"), (None, text), (None, None), (3, None), (3, None), (large, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit(None).cast("string"))
    groups = near_copies.near_copies(docs).collect()
    assert sorted(str(tuple(r)) for r in groups) == sorted(
        str(r) for r in [(1, 196, 1), (1, 196, 1), (1, 1, 1), (2, 197, 1), (None, 196, 1), (None, 0, None), (3, 0, 3), (3, 0, 3), (large, 1, large)]
    )
    assert [r["kept"] for r in quality_rules.judge(docs).orderBy("n_words").collect()] == [False] * 5 + [True] * 4
    sharded = shards.shard_documents(docs, 3).collect()
    assert sorted((r["shard"], r["slot"]) for r in sharded) == [(s, i) for s in range(3) for i in range(3)]
    results = [line_spread.remove_boilerplate(docs), packing.pack_documents(docs), mixing.mixing_rates(docs, spark.createDataFrame([(1, "x")], "id long, label string"))]
    assert [r.count() for r in results] == [len(rows)] * 3


def test_vectors_with_null_and_repeated_ids(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 2.1]), (None, [1.0, 2.0]), (None, None), (3, None), (3, None), (3, [5.0, -1.0])]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(str(tuple(r)) for r in found) == sorted(
        str(r) for r in [(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (None, 3, 1, False), (None, 0, None, True)] + [(3, 0, 3, True)] * 3
    )


def test_empty_tables_give_no_rows(spark):
    docs = documents(spark, [""]).limit(0)
    none = spark.createDataFrame([], "id long, label string")
    results = [
        near_copies.near_copies(docs), packing.pack_documents(docs), quality_rules.judge(docs), line_spread.remove_boilerplate(docs),
        shards.shard_documents(docs), mixing.mixing_rates(docs, none), language.predict(docs, None),
        length_histogram.context_limits(length_histogram.document_lengths(docs)),
        urls.judge_urls(spark.createDataFrame([], "page_id long, url string")),
        vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
