"""Complete report sets published as releases, seen whole or not at all.

A release's files are written under a new folder.  Only when all six have been
read back and compared is the release entered in the ``releases`` table, in
one small file.  Readers follow that table, so a failed or running publication
leaves the releases before it in place.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sinistral.constants import LATEST_ARCHIVES
from sinistral.functions.period import QUARTER_ARCHIVE
from sinistral.operators.joins import Dimension
from sinistral.plans import inputs
from sinistral.plans.run import Reports, build_reports, report_manifest, write_reports
from sinistral.session import cut_lineage, read_if_present, work_dir

RELEASES = "releases"
_ENTRY = "release string, version string, published_at timestamp, report string, path string, n_rows long, control_total decimal(28,2)"


def publish(spark: SparkSession, reports: Reports, root: str, release: str) -> str:
    """Write the six reports as a new version of ``release`` and make it visible; returns its folder."""
    version = uuid.uuid4().hex[:12]
    folder = os.path.join(root, release, version)
    manifest = report_manifest(spark, write_reports(reports, folder))
    entry = manifest.select(F.lit(release).alias("release"), F.lit(version).alias("version"), F.current_timestamp().alias("published_at"), "report", "path", "n_rows", "control_total")
    entry.coalesce(1).write.mode("append").parquet(os.path.join(root, RELEASES))
    return folder


def published(spark: SparkSession, root: str) -> DataFrame:
    """The reports of each release's latest version: ``release``, ``report``, ``path``, ``n_rows``, ``control_total`` and ``current``.

    ``current`` marks the release of the latest quarter.
    """
    every = read_if_present(spark, os.path.join(root, RELEASES), _ENTRY)
    if every is None:
        every = spark.createDataFrame([], _ENTRY)
    newest = every.groupBy("release").agg(F.max_by("version", F.struct("published_at", "version")).alias("version"))
    period = F.struct(F.substring("release", 3, 4), F.substring("release", 1, 1))
    latest = newest.agg(F.max_by("release", period).alias("latest"))
    shown = every.join(F.broadcast(newest), ["release", "version"], "left_semi").join(F.broadcast(latest))
    return shown.select("release", "report", "path", "n_rows", "control_total", (F.col("release") == F.col("latest")).alias("current"))


def publish_history(spark: SparkSession, facts: DataFrame, archives: list[str], registry: Dimension, root: str) -> None:
    """Publish a release for each quarterly archive, as a run at the end of that quarter would have.

    It covers the archive's quarter and up to two earlier ones of the same year.  ``facts`` are
    those of all archives, checkpointed.  Releases are published in order of time.
    """
    dated = sorted((name[2:6], name[0], name) for name in archives if re.match(QUARTER_ARCHIVE, name))
    for i, (year, _, release) in enumerate(dated):
        covered = [name for y, _, name in dated[: i + 1] if y == year][-LATEST_ARCHIVES:]
        publish(spark, build_reports(facts.filter(F.col("archive").isin(covered)), registry), root, release)


def report_release_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the reports of every past quarter; returns what readers of the releases see."""
    root = work_dir(spark, "releases")
    facts = cut_lineage(inputs.all_facts(spark, data_dir))
    # A few archives a year; one without facts has a release of empty reports.
    archives = [row[0] for row in inputs.lines(spark, data_dir).select("archive").distinct().collect()]
    publish_history(spark, facts, archives, inputs.registry(spark, data_dir), root)
    return published(spark, root).drop("path")
