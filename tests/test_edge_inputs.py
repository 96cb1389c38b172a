"""Inputs at the edges: many columns, blank headers, long chains, huge groups, odd markup and quotes."""

from __future__ import annotations

import csv
import datetime
import os
import shutil

from pyspark.sql import functions as F

from sinistral.operators.consolidate import exact_mean
from sinistral.operators.registry_audit import operator_identity_groups
from sinistral.sources import members as member_files

LANDED = datetime.datetime(2025, 7, 1)
NEEDED = ["REG_ANS", "DESCRICAO", "VL_SALDO_INICIAL", "VL_SALDO_FINAL"]


def test_quoted_line_keeps_fields_after_many_columns(spark):
    header = [f"C{i}" for i in range(40)] + NEEDED
    line = ['"a;""b"""'] + ["x"] * 39 + ["701", '"Despesas; outras"', "1,00", '"2,00"']
    content = "\n".join([";".join(header), ";".join(line)]).encode("latin-1")
    members = spark.createDataFrame([("1T2025.zip", "a.csv", LANDED, bytearray(content))], "archive string, member string, landed_at timestamp, content binary")
    row = member_files.scan_ledger_files(members, ("csv",)).first()
    assert (row["reg_ans"], row["descricao"], row["vl_saldo_inicial"], row["vl_saldo_final"]) == ("701", "Despesas; outras", "1,00", "2,00")


def test_blank_header_cell_does_not_hide_a_missing_column(spark):
    heads = spark.createDataFrame([(["REG_ANS", None, "DESCRICAO", "VL_SALDO_INICIAL"],)], "header array<string>")
    assert heads.select(member_files.missing_columns(F.col("header"))).first()[0] == ["closing"]


def test_long_chain_is_one_group(spark):
    # Each row shares its tax ID with the row before it and its registration with the row after it.
    rows = [(i, str(10_000 + i // 2), str(20_000 + (i + 1) // 2)) for i in range(500)] + [(900, "", None), (901, None, None)]
    registry = spark.createDataFrame(rows, "ord long, cnpj_digits string, reg_key string")
    found = {r["ord"]: (r["group_id"], r["group_size"]) for r in operator_identity_groups(registry).collect()}
    assert {found[i] for i in range(500)} == {(0, 500)}
    assert found[900] == (900, 1) and found[901] == (901, 1)


def test_mean_is_exact_for_huge_groups_and_ties(spark):
    rows = [("60000000000.00", 12_000_000_000), ("0.05", 2), ("0.07", 2), ("-0.05", 2), ("1.00", 3), ("5.00", 0)]
    df = spark.createDataFrame(rows, "t string, n long").select(exact_mean(F.col("t").cast("decimal(28,2)"), F.col("n")).alias("m"))
    assert [None if r["m"] is None else str(r["m"]) for r in df.collect()] == ["5.00", "0.02", "0.04", "-0.02", "0.33", None]
