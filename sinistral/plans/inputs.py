"""Shared inputs of the jobs: staged tables and the size-checked registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sinistral.operators import facts
from sinistral.operators.facts import FACT_COLUMNS, facts_from_lines
from sinistral.operators.joins import Dimension
from sinistral.sources import tables
from sinistral.sources.registry import canonical_registry


def registry(spark: SparkSession, data_dir: str) -> Dimension:
    """The canonical registry, with its broadcast size checked once."""
    return Dimension.checked(canonical_registry(tables.operator_registry(spark, data_dir)))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.ledger_lines(spark, data_dir)


def selected_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of the three latest quarterly archives, with ``valid``."""
    return facts.selected_facts(lines(spark, data_dir), registry(spark, data_dir))


def all_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of every quarterly archive, with ``valid``."""
    return facts_from_lines(lines(spark, data_dir), registry(spark, data_dir))


__all__ = ["FACT_COLUMNS", "all_facts", "lines", "registry", "selected_facts"]
