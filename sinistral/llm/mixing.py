"""Mixing a corpus to target weights of domains that documents belong to only in part.

A classifier fitted on a labelled table gives each document's posterior over
the domains.  Projected gradient steps then fit one rate per document, not
negative, so that the expected tokens of each domain meet its target.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sinistral.llm.rows import row_key
from sinistral.llm.sampling import labelled_features
from sinistral.llm.tokens import encoder, read_vocabulary, text_bytes
from sinistral.session import cut_lineage

# One feature per token id; greater ids wrap around.
CELLS = 1 << 16
# Labelled documents of each domain that the classifier is fitted on, about.
TEXTS_PER_DOMAIN = 800
FIT_STEPS = 1000
# Token ids of all labelled documents that are multiplied at once.
BLOCK = 4096
# Rates are fitted until every domain is this close to its target, or no rate would move further than this along the gradient.
TOLERANCE = 1e-3
# Tokens of each domain that the mixed corpus should hold, as a multiple of those it has.
WEIGHTS = {"sound": 1.0, "poor": 0.5, "toxic": 0.25}


@dataclass(frozen=True)
class DomainModel:
    """A softmax regression over the presence of token ids."""

    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray


def _cells(ids: bytes) -> np.ndarray:
    return np.unique(np.frombuffer(ids, "<u4") % CELLS)


def fit_domains(labels: DataFrame, texts: DataFrame, vocabulary: bytes, per_domain: int = TEXTS_PER_DOMAIN) -> DomainModel | None:
    """A model from labels ``(id, label)`` and texts ``(id, text)``, about ``per_domain`` of each label; None without any row."""

    def present(texts: pa.Array) -> np.ndarray:
        found = np.zeros((len(texts), CELLS), bool)
        for i, ids in enumerate(encoder(vocabulary).encode_all(text_bytes(texts))):
            found[i, _cells(ids)] = True
        return found

    labels, found, counts = labelled_features(labels, texts, per_domain, CELLS, present)
    if not len(labels):
        return None
    domains = sorted(set(labels))
    y = (labels[:, None] == np.array(domains, object)[None, :]).astype(np.float64)
    scale = np.sqrt(np.max([_evidence(found, column > 0) for column in y.T], 0)).astype(np.float32)
    blocks = [slice(at, at + BLOCK) for at in range(0, CELLS, BLOCK)]
    # Weights are sums of labelled documents, so the fit needs only the products of those.
    products = np.zeros((len(y), len(y)))
    for block in blocks:
        x = found[:, block] * scale[block]
        products += x @ x.T
    rate = min(0.1, 2 * len(y) / max(np.linalg.eigvalsh(products)[-1], 1e-9))
    parts, speed, bias = np.zeros_like(y), np.zeros_like(y), np.log(y.mean(0))
    for _ in range(FIT_STEPS):
        error = _softmax(products @ parts + bias) - y
        speed = 0.9 * speed - (error / len(y) + 1e-4 * parts)
        parts += rate * speed
        bias -= rate * error.mean(0)
    weights = np.concatenate([(found[:, block] * scale[block]).T @ parts * scale[block, None] for block in blocks])
    natural = np.array([counts[d] for d in domains]) / sum(counts.values())
    return DomainModel(domains, weights.astype(np.float32), bias + np.log(natural) - np.log(y.mean(0)))


def _evidence(found: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """How far each feature's share of documents differs inside and outside a domain, from 0 to 1 for the most telling.

    Features count by it in the fit, so that many chance differences do not outweigh a few real ones; none is left out.
    """
    n, m = max(inside.sum(), 1), max((~inside).sum(), 1)
    a, b = found[inside].sum(0) / n, found[~inside].sum(0) / m
    both = (a * n + b * m) / (n + m)
    apart = np.abs(a - b) / np.sqrt(np.maximum(both * (1 - both), 1 / (n + m)) * (1 / n + 1 / m))
    return apart / max(apart.max(), 1e-9)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def memberships(docs: DataFrame, model: DomainModel, vocabulary: bytes) -> DataFrame:
    """``(doc_id, row_key, tokens, shares)``: token count and posterior over ``model.domains`` of each whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode_all
        for batch in batches:
            tokens, margins = [], []
            for ids in encode(text_bytes(batch.column(2))):
                tokens.append(len(ids) // 4)
                margins.append(model.weights[_cells(ids)].sum(0) + model.bias)
            shares = _softmax(np.array(margins, np.float64).reshape(len(batch), len(model.domains)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(tokens, pa.int64()), pa.array(list(shares), pa.list_(pa.float64()))], ["doc_id", "row_key", "tokens", "shares"])

    return docs.select(F.col("doc_id").cast("long"), row_key().alias("row_key"), "text").mapInArrow(run, "doc_id long, row_key long, tokens long, shares array<double>")


def fit_rates(members: DataFrame, targets: list[float]) -> tuple[DataFrame, list[float]]:
    """Add ``rate``: the repeats per document that bring each domain's expected tokens to its share of ``targets``.

    ``members`` has ``tokens`` and ``shares``; ``targets`` are multiples of the
    tokens a domain has now.  Rates minimise the squared distance to the targets, each domain weighted by its tokens.
    Also returns what remains for each domain: expected tokens less target, as a share of
    the tokens it has.  Targets that no rates can meet together leave gaps.

    Steps start from a rate of 1, run along the gradient and are cut off at 0.  A step is first
    scaled by how much domains overlap.  Where that brings no gain, the plain gradient step, which never
    leads away from the targets, takes its place; the fit ends when that one gains nothing either.  Each step is
    one aggregation to a few sums; a document's rate follows from the steps so far, so no table is rewritten.
    Targets near what is there take about three steps, those that push many rates to 0 dozens or even hundreds.
    """
    k = len(targets)
    steps: list[list[float]] = []
    scaled, before, far = False, np.zeros(k), np.inf
    while True:
        rate = F.lit(1.0)
        if steps:
            moves = F.array(*[F.array(*[F.lit(x) for x in step]) for step in steps])
            rate = F.aggregate(moves, rate, lambda r, step: F.greatest(F.lit(0.0), r - sum(F.col("shares")[i] * step[i] for i in range(k))))
        rated = members.withColumn("rate", rate)
        held = [F.col("tokens") * F.col("shares")[i] for i in range(k)]
        movable = F.when(F.col("rate") > 0, 1.0).otherwise(0.0)
        sums = [*held, *[h * F.col("rate") for h in held], *[h * F.col("shares")[j] * movable for h in held for j in range(k)]]
        found = np.array([x or 0.0 for x in rated.agg(*[F.sum(x) for x in sums]).first()])
        have = np.where(found[:k] > 0, found[:k], 1.0)
        gaps = found[k : 2 * k] / have - np.where(found[:k] > 0, targets, 0.0)
        distance = (have * gaps**2).sum() / have.sum()
        if np.abs(gaps).max() < TOLERANCE:
            return rated, gaps.tolist()
        if far - distance < TOLERANCE**2:
            if not scaled:
                return rated, gaps.tolist()
            steps[-1], scaled = before.tolist(), False
            continue
        before, far, scaled = gaps, distance, True
        overlap = found[2 * k :].reshape(k, k) / have[:, None]
        steps.append(np.linalg.solve(overlap + 1e-3 * np.eye(k), gaps).tolist())


def mixing_rates(docs: DataFrame, labels: DataFrame, weights: dict[str, float] = WEIGHTS, vocabulary_path: str | None = None) -> DataFrame:
    """``(doc_id, tokens, domain, shares, rate, row_key, gaps)`` for every document.

    ``docs`` needs ``doc_id`` (long) and ``text``; ``labels`` has the ``id``
    and domain (``label``) of some of them.  ``weights`` gives the tokens that each domain should have, as a
    multiple of what it has; domains not named keep theirs.  ``shares`` is a map from
    domain to posterior, ``domain`` the likeliest (the first by name of equal ones).  ``gaps``, the same
    in every row, maps each domain to what its expected tokens end above target, as a share of those it has.  Null and empty texts have no tokens.
    Without labelled documents every rate is 1 and ``domain`` is null.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    model = fit_domains(labels, docs.select(F.col("doc_id").alias("id"), "text"), vocabulary) or DomainModel([""], np.zeros((CELLS, 1), np.float32), np.zeros(1))
    members = cut_lineage(memberships(docs, model, vocabulary))
    rated, gaps = fit_rates(members, [weights.get(d, 1.0) for d in model.domains])
    names = F.array(*[F.lit(d) for d in model.domains])
    best = F.get(names, F.array_position("shares", F.array_max("shares")).cast("int") - 1)
    return rated.select(
        "doc_id", "tokens", F.nullif(best, F.lit("")).alias("domain"), F.map_from_arrays(names, "shares").alias("shares"), "rate", "row_key",
        F.map_from_arrays(names, F.array(*[F.lit(g) for g in gaps])).alias("gaps"),
    )


def domain_labels(labels: DataFrame) -> DataFrame:
    """``(id, label)`` from rows ``(doc_id, quality, toxic)``: toxic, else sound or poor; unlabelled rows drop."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "sound").when(F.col("quality") == 0, "poor")
    return labels.select(F.col("doc_id").alias("id"), domain.alias("label")).filter("label is not null").dropDuplicates(["id"])


def mix(docs: DataFrame, labels: DataFrame, weights: dict[str, float] = WEIGHTS) -> DataFrame:
    """``docs`` drawn by rate, each row at most once: rates of 1 or more always stay.

    The draw is a hash of id and text, so it is repeatable, and rows with a null or
    repeated id are drawn by their own rate.  All columns are kept.
    """
    rates = mixing_rates(docs, domain_labels(labels), weights)
    draw = F.pmod(F.xxhash64("row_key", F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    left_out = rates.filter(draw >= F.col("rate") + TOLERANCE * 10).select(F.col("row_key").alias("_row"))
    return docs.join(left_out, row_key() == F.col("_row"), "left_anti")


def domain_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates of all ``documents`` for the default weights, with domains learned from ``labels``."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    return mixing_rates(docs, domain_labels(labels))
