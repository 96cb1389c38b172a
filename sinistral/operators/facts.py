"""Claims-expense facts: current claims lines matched to registry rows.

A fact is one (current claims line, matching registry row) pair:
``archive, member, line_no, ord, reg_id, cnpj, legal_name, expense,
quarter, year`` plus ``valid`` (the registry row's tax-ID check) and, when
built from deliveries, ``landed_at``.  Registration numbers match with
leading zeros ignored on both sides; a null or unknown number matches
nothing, and a number listed on several registry rows yields one fact per
row (the lines' expense then counts more than once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sinistral.functions.text import registration_key
from sinistral.operators.joins import Dimension, join_dimension
from sinistral.operators.ledger import (
    archive_names,
    current_claims_lines,
    in_archives,
    latest_deliveries,
    select_latest_archives,
    with_archive_period,
    with_expense,
)
from sinistral.functions.period import is_archive_name

FACT_COLUMNS = [
    "archive",
    "member",
    "line_no",
    "ord",
    "reg_id",
    "cnpj",
    "legal_name",
    "expense",
    "quarter",
    "year",
]

def fact_order_key():
    """A struct that sorts ascending in fact order (newest archive first)."""
    return F.struct(
        (-F.col("year")).alias("y"),
        (-F.col("quarter")).alias("q"),
        F.col("member").alias("m"),
        F.col("line_no").alias("l"),
        F.col("ord").alias("o"),
    )


def registry_side(registry: Dimension) -> Dimension:
    """The registry columns a fact needs, keyed by ``reg_key``; null keys never match."""
    cols = registry.df.filter(F.col("reg_key").isNotNull()).select(
        "reg_key", "ord", "reg_id", "cnpj", "legal_name", F.col("cnpj_valid").alias("valid")
    )
    return registry.derive(cols)


def match_registry(lines: DataFrame, registry: Dimension, keep: list[str] | None = None) -> DataFrame:
    """Inner join of parsed claims lines with every registry row of the same registration key."""
    keyed = lines.withColumn("reg_key", registration_key("reg_ans")).filter(F.col("reg_key").isNotNull())
    joined = join_dimension(keyed, registry_side(registry), ["reg_key"], "inner", salt_from=["archive", "member", "line_no"])
    return joined.select(*FACT_COLUMNS, "valid", *(keep or []))


def facts_from_lines(
    lines: DataFrame,
    registry: Dimension,
    archives: DataFrame | None = None,
    deliveries: Dimension | None = None,
) -> DataFrame:
    """Facts of the current claims lines, of ``archives`` (``archive`` column) or of every quarterly archive."""
    scoped = in_archives(lines, archives) if archives is not None else lines.filter(is_archive_name("archive"))
    claims = current_claims_lines(scoped, deliveries=deliveries)
    parsed = with_archive_period(with_expense(claims))
    return match_registry(parsed, registry)


def latest_archives_of(lines: DataFrame) -> DataFrame:
    """The three latest quarterly archives named in a table (at most three rows)."""
    return select_latest_archives(archive_names(lines))


def selected_claims_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current claims lines of the three latest archives, and those archives."""
    deliveries = latest_deliveries(lines)
    archives = select_latest_archives(archive_names(deliveries.df))
    return current_claims_lines(in_archives(lines, archives), deliveries=deliveries), archives


def selected_facts(lines: DataFrame, registry: Dimension) -> DataFrame:
    """Facts of the three latest quarterly archives of the ledger.

    The latest deliveries are aggregated once and also name the archives, so
    the lines are scanned twice in all: once for that aggregate, once for
    the claims lines.
    """
    deliveries = latest_deliveries(lines)
    archives = select_latest_archives(archive_names(deliveries.df))
    return facts_from_lines(lines, registry, archives, deliveries)


def with_validity(facts: DataFrame) -> DataFrame:
    """Facts with ``valid`` as a plain column (false when the tax ID is null)."""
    return facts.withColumn("valid", F.coalesce(F.col("valid"), F.lit(False)))
