"""Stages of the corpus pipeline on small rows that the tests build."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from tests.llm.test_operators import words

DOCS = "doc_id long, text string, source string, row_key long"


def test_stages_keep_clean_documents_whatever_their_ids(spark, scratch_dir):
    rng = random.Random(8)
    clean = [" ".join(words(rng, 120)) for _ in range(4)]
    rows = [(1, clean[0]), (1, clean[0]), (1, clean[1]), (2, clean[0] + " end"), (None, clean[2]), (None, clean[2]), (None, clean[3]), (None, "too short"), (1, None)]
    docs = spark.createDataFrame([(i, t, "s", None) for i, t in rows], DOCS)
    good = corpus_pipeline.reject_poor(spark, docs, "")
    assert good.columns == docs.columns and good.count() == 7
    cleaned = corpus_pipeline.remove_common_lines(spark, docs.withColumn("n_chars", docs["doc_id"]), "")
    assert cleaned.count() == len(rows)
    single = corpus_pipeline.keep_one_copy(spark, good, "")
    kept = Counter(r["text"].removesuffix(" end") for r in single.collect())
    assert single.columns == docs.columns and kept == dict.fromkeys(clean, 1)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(scratch_dir + "/labels.parquet")
    mixed = corpus_pipeline.mix_domains(spark, single, scratch_dir)
    assert mixed.columns == docs.columns and mixed.count() == 4
    assert corpus_pipeline.pack_sequences(spark, mixed, "").count() == 4
