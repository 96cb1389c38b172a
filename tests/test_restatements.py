"""Totals known over time, against reference SQL, past runs, and deliveries invented for the case."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from sinistral.constants import CLAIMS_ACCOUNT
from sinistral.operators.consolidate import quarterly_sum_mean
from sinistral.operators.facts import facts_from_lines
from sinistral.operators.joins import Dimension
from sinistral.operators.restatements import expense_changes, restatement_history, totals_known_at
from sinistral.plans import inputs
from sinistral.plans.reconcile_jobs import EXPENSE_RESTATEMENT_HISTORY_SQL, expense_restatement_history
from tests.compare import assert_same, duck, spark_rows
from tests.conftest import data_root

LINES = "archive string, member string, line_no long, landed_at timestamp, reg_ans string, descricao string, vl_saldo_inicial string, vl_saldo_final string"
REGISTRY = "reg_key string, ord long, reg_id string, cnpj string, legal_name string, cnpj_valid boolean"


def day(n):
    return dt.datetime(2025, 1, n)


def deliveries(spark):
    """Two invented members of one archive, one of them delivered six times, with a repeated line."""
    closing = {1: "10,00", 2: "10,00", 3: "12,50", 5: None, 7: "10,00", 9: "n/d"}
    rows = [("1T2025.zip", "a.csv", 1, day(n), "007", CLAIMS_ACCOUNT if value else "Outra", "0", value or "1,00") for n, value in closing.items()]
    rows += [rows[0], ("1T2025.zip", "b.csv", 1, day(4), "8", CLAIMS_ACCOUNT, "1,00", "0,00"), ("notes.zip", "c.csv", 1, day(6), "7", CLAIMS_ACCOUNT, "0", "5,00")]
    return spark.createDataFrame(rows, LINES)


def companies(spark):
    rows = [("7", 1, "7", "A", "Alfa", True), ("8", 2, "8", "B", "Beta", True), ("8", 3, "8", "C", None, True), ("8", 4, "8", "D", "Delta", False)]
    return Dimension(spark.createDataFrame(rows, REGISTRY), True)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    assert_same(expense_restatement_history(spark, data_dir), duck(data_dir), EXPENSE_RESTATEMENT_HISTORY_SQL)


def test_totals_change_vanish_and_return(spark):
    rows = restatement_history(expense_changes(deliveries(spark), companies(spark))).orderBy("cnpj", "known_from").collect()
    assert [(r.cnpj, r.known_from.day, r.known_to and r.known_to.day, str(r.total_expense)) for r in rows] == [
        ("A", 1, 3, "10.00"), ("A", 3, 5, "12.50"), ("A", 7, 9, "10.00"), ("A", 9, None, "0.00"), ("B", 4, None, "-1.00"),
    ]


def test_later_changes_can_be_appended(spark):
    lines, registry = deliveries(spark), companies(spark)
    whole = spark_rows(restatement_history(expense_changes(lines, registry)))
    for n in (0, 2, 3, 5, 9):
        cut = day(n) if n else dt.datetime(2024, 1, 1)
        known = expense_changes(lines.filter(F.col("landed_at") <= F.lit(cut)), registry)
        assert spark_rows(restatement_history(known.union(expense_changes(lines, registry, after=cut)))) == whole


def test_past_reports_can_be_reproduced(spark):
    data_dir = os.path.join(data_root(), "odd")
    lines, registry = inputs.lines(spark, data_dir), inputs.registry(spark, data_dir)
    history = expense_restatement_history(spark, data_dir).cache()
    moments = sorted(r[0] for r in lines.select("landed_at").distinct().collect())
    for when in (moments[0], moments[len(moments) // 2], moments[-1]):
        then = quarterly_sum_mean(facts_from_lines(lines.filter(F.col("landed_at") <= F.lit(when)), registry)).drop("mean_expense")
        assert spark_rows(totals_known_at(history, when)) == spark_rows(then)
    history.unpersist()
