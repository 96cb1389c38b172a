"""Filtering of web addresses: listed rules first, then the likelihood ratio of two character models.

Addresses that a rule accepts or rejects train one variable-order Markov model
each.  Other addresses are judged by the difference of their mean
log-likelihoods per character under the two, against a calibrated threshold.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sinistral.llm.wordhash import mix, text_slices

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Longest context, in bytes.
ORDER = 4
# Weight of the shorter context's estimate, as a number of sightings.
SMOOTHING = 2.0
# Buckets of score differences, from -8 to 8, that the threshold is calibrated on.
BUCKETS = 1600


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host, and path; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host the address is in and whose path it starts with; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        inside = (host == name) | F.endswith(host, F.lit("." + name))
        found = F.when(inside & F.startswith(path, F.lit(slash + rest)), F.lit(rule)).otherwise(found)
    return found


def _contexts(urls: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, int]]:
    """For every order: row, hash of the context and hash of context and next byte, at each byte with that much before it."""
    for first, raw, offsets in text_slices(urls):
        codes = raw.astype(np.uint64)
        row = np.repeat(np.arange(len(offsets) - 1) + first, np.diff(offsets))
        place = np.arange(len(raw)) - np.repeat(offsets[:-1], np.diff(offsets))
        context = np.zeros(len(raw), np.uint64)
        for order in range(ORDER + 1):
            if order:
                context[order:] = context[order:] * np.uint64(256) + codes[:-order] + np.uint64(1)
            full = place >= order
            known = mix(context[full] + np.uint64(order))
            # The high bits keep a byte without context apart from contexts, which are small numbers.
            after = mix(known ^ ((codes[full] + np.uint64(1)) << np.uint64(48)))
            yield order, row[full], known.view(np.int64), after.view(np.int64), np.flatnonzero(full)


@dataclass(frozen=True)
class UrlModel:
    """Sightings of every context, and of every context with its next byte, in rejected (0) and accepted (1) addresses.

    ``keys`` has their sorted hashes, so its size grows with the variety of the addresses.
    """

    keys: np.ndarray
    sightings: np.ndarray

    def seen(self, wanted: np.ndarray) -> np.ndarray:
        """Sightings of each hash in rejected and accepted addresses."""
        if not len(self.keys):
            return np.zeros((2, len(wanted)))
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return self.sightings[:, at] * (self.keys[at] == wanted)

    def differences(self, urls: pa.Array) -> np.ndarray:
        """Mean log-likelihood per byte when accepted less that when rejected; 0 for empty addresses."""
        total, sizes = np.zeros(len(urls)), np.zeros(len(urls))
        for order, row, known, after, at in _contexts(urls):
            if order == 0:
                rows, chance = row, np.full((2, len(at)), 1 / 256)
            chance[:, at] = (self.seen(after) + SMOOTHING * chance[:, at]) / (self.seen(known) + SMOOTHING)
            if order == ORDER:
                total += np.bincount(rows, np.log(chance[1]) - np.log(chance[0]), len(urls))
                sizes += np.bincount(rows, minlength=len(urls))
        return total / np.maximum(sizes, 1)


def fit(known: DataFrame) -> UrlModel:
    """Counts over all rows ``(kind, address)``: kind 0 for rejected, 1 for accepted.

    Tasks send the distinct hashes of each slice with their number, and Spark adds them up.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = batch.column(0).to_numpy(zero_copy_only=False)
            for _, row, context, after, _ in _contexts(batch.column(1)):
                for kind in (0, 1):
                    own = kinds[row] == kind
                    keys, n = np.unique(np.concatenate([context[own], after[own]]), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.full(len(keys), kind)), pa.array(n)], ["key", "kind", "n"])

    counted = known.select("kind", "address").mapInArrow(count, "key long, kind long, n long")
    of_kind = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0))
    rows = counted.groupBy("key").agg(of_kind(0).alias("rejected"), of_kind(1).alias("accepted")).toPandas().sort_values("key")
    return UrlModel(rows["key"].to_numpy(np.int64), rows[["rejected", "accepted"]].to_numpy(np.float64).T.copy())


def score(rows: DataFrame, model: UrlModel, columns: list[str]) -> DataFrame:
    """``columns`` of ``rows`` and ``difference``, the model's verdict on ``address``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(model.differences(batch.column(len(columns))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*columns, "difference"])

    chosen = rows.select(*columns, "address")
    return chosen.mapInArrow(run, chosen.drop("address").schema.add("difference", "double"))


def calibrate(scored: DataFrame) -> float:
    """The difference that best splits rows ``(kind, difference)``, each kind weighing the same; 0 if one is missing."""
    bucket = F.greatest(F.lit(0), F.least(F.lit(BUCKETS - 1), F.floor((F.col("difference") + 8) * BUCKETS / 16)))
    counts = np.zeros((2, BUCKETS))
    for r in scored.groupBy("kind", bucket.alias("bucket")).count().collect():  # two rows per bucket at most
        counts[r["kind"], r["bucket"]] = r["count"]
    if not counts.sum(1).all():
        return 0.0
    shares = counts / counts.sum(1, keepdims=True)
    below = np.concatenate([np.zeros((2, 1)), np.cumsum(shares, 1)], axis=1)
    wrong = below[1] + 1 - below[0]
    best = np.flatnonzero(np.isclose(wrong, wrong.min()))
    return float(best[len(best) // 2] * 16 / BUCKETS - 8)


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, difference)`` for every page.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored.  ``rules`` maps ``host/path`` prefixes to ``block`` or
    ``allow``; the longest fitting one decides.  Other addresses are allowed if
    their likelihood difference reaches the threshold.  The models learn from four fifths of the addresses
    with a rule, and the threshold is set on the last fifth.  If no rule of one kind fits any address, or the url
    is null, empty or without ``://``, the verdict without a rule is ``allow``.
    """
    host, path = url_parts(F.col("url"))
    address = F.coalesce(F.expr("substring(url, instr(url, '://') + 3)"), F.lit(""))
    parts = pages.select("page_id", "url").withColumns({"host": host, "path": path})
    parts = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("address", F.when(F.col("host") == "", "").otherwise(F.lower(address)))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    known = parts.filter(F.col("rule").isNotNull()).select((verdicts[F.col("rule")] == "allow").cast("int").alias("kind"), "address")
    test = F.crc32("address") % 5 == 0
    model = fit(known.filter(~test))
    threshold = calibrate(score(known.filter(test), model, ["kind"]))
    judged = score(parts, model, ["page_id", "host", "path", "rule"])
    fair = (F.col("difference") >= threshold) | (F.col("host") == "")
    verdict = F.coalesce(verdicts[F.col("rule")], F.when(fair, "allow").otherwise("block"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "difference")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on all addresses of the ``pages`` table."""
    return judge_urls(spark.read.parquet(os.path.join(data_dir, "pages.parquet")))
