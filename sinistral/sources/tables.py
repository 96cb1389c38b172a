"""Staged Parquet tables, one folder per table name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LEDGER_LINES = "ledger_lines"
OPERATOR_REGISTRY = "operator_registry"
ARCHIVE_MEMBERS = "archive_members"
LISTING_PAGES = "listing_pages"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LEDGER_LINES)


def operator_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OPERATOR_REGISTRY)


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ARCHIVE_MEMBERS)


def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LISTING_PAGES)


def archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_files")


def registry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_files")
