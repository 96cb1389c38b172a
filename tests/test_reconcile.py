"""Reconciliations against reference SQL, and on rows invented for the case."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from sinistral.constants import CLAIMS_ACCOUNT
from sinistral.operators.reconcile import nested_accounts, repaired_tax_id
from sinistral.plans import reconcile_jobs as R
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [
    (R.nested_claims_accounts, R.NESTED_CLAIMS_ACCOUNTS_SQL),
    (R.balance_continuity_check, R.BALANCE_CONTINUITY_CHECK_SQL),
    (R.tax_id_recovery_run, R.TAX_ID_RECOVERY_RUN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql):
    data_dir = os.path.join(data_root(), "odd")
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_three_levels_of_accounts(spark):
    when = dt.datetime(2025, 1, 1)
    # An invented chain of three accounts with a sibling, and a later, unrelated one; one balance is no number.
    rows = [("41", "10,00"), ("411", "6,00"), ("4111", "2,00"), ("4112", "n/d"), ("42", "1,00"), ("5", "3,00")]
    lines = [("1T2025.zip", "m.csv", i, when, None, "007", code, CLAIMS_ACCOUNT, "0", value) for i, (code, value) in enumerate(rows)]
    schema = "archive string, member string, line_no long, landed_at timestamp, data string, reg_ans string, cd_conta string, descricao string, vl_saldo_inicial string, vl_saldo_final string"
    row = nested_accounts(spark.createDataFrame(lines, schema)).first()
    assert (row.reg_key, str(row.total_expense), str(row.detail_expense), row.parent_accounts) == ("7", "22.00", "6.00", ["41", "411"])


def test_repaired_tax_ids(spark):
    texts = {" 1222333000181.0 ": "01222333000181", "11.222.333/0001-81": "11222333000181", "0.0": "00000000000000", "x": "", None: None, "1" * 15: "1" * 15}
    df = spark.createDataFrame([(t,) for t in texts], "cnpj string")
    assert {r[0]: r[1] for r in df.select("cnpj", repaired_tax_id("cnpj")).collect()} == texts
