"""A small hand-built ledger and registry with outputs derived by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from sinistral.constants import CLAIMS_ACCOUNT
from sinistral.operators import consolidate
from sinistral.operators.facts import facts_from_lines, latest_archives_of
from sinistral.operators.joins import Dimension
from sinistral.operators.registry_audit import registry_audit, registry_conflict_stats
from sinistral.sources.registry import canonical_registry

LANDED = dt.datetime(2025, 11, 1)

# Invented registry rows: two names for one tax ID, a wrong check digit and lost zeros.
REGISTRY = [
    (1, "100001", "11222333000181", "ALFA", "Cooperativa", "SP"),
    (2, "100002", "11222333000181", "ALFA NOVA", "Cooperativa", "RJ"),
    (3, "100003", "11444777000161", "BETA", "Seguradora", None),
    (4, "100004", "11222333000182", "GAMA", "Autogestão", "MG"),
    (5, "000515", "00123456000149", "DELTA SAÚDE", "Seguradora", "PR"),
]

# Invented ledger lines: (archive, reg_ans, description, opening, closing).
LEDGER = [
    ("3T2025.zip", "100001", CLAIMS_ACCOUNT, "0", "100,00"),
    ("3T2025.zip", "100001", CLAIMS_ACCOUNT, "50,00", "250,00"),
    ("3T2025.zip", "100002", CLAIMS_ACCOUNT, "0", "70,00"),
    ("3T2025.zip", "100003", CLAIMS_ACCOUNT, "10,00", "abc"),
    ("3T2025.zip", "100004", CLAIMS_ACCOUNT, "0", "5,00"),
    ("3T2025.zip", "515", CLAIMS_ACCOUNT, "0", "9,99"),
    ("3T2025.zip", "999999", CLAIMS_ACCOUNT, "0", "1,00"),
    ("3T2025.zip", "100001", "Outras", "0", "999,00"),
    ("2T2025.zip", "100001", CLAIMS_ACCOUNT, "0", "100,00"),
    ("2T2025.zip", "100003", CLAIMS_ACCOUNT, "30,00", "10,00"),
]


@pytest.fixture()
def golden(spark):
    registry_raw = spark.createDataFrame(
        REGISTRY, "ord long, registro_operadora string, cnpj string, razao_social string, modalidade string, uf string"
    )
    rows = [
        (archive, "m.csv", i + 1, LANDED, "2025-07-01", reg, "41", desc, o, c)
        for i, (archive, reg, desc, o, c) in enumerate(LEDGER)
    ]
    lines = spark.createDataFrame(
        rows,
        "archive string, member string, line_no long, landed_at timestamp, data string, reg_ans string, "
        "cd_conta string, descricao string, vl_saldo_inicial string, vl_saldo_final string",
    )
    registry = Dimension.checked(canonical_registry(registry_raw))
    facts = facts_from_lines(lines, registry, latest_archives_of(lines))
    return facts, registry


def test_side_reports(golden):
    facts, registry = golden
    cons = consolidate.quarterly_sum_mean(facts)
    vol = {r.legal_name: r.stddev_expense for r in consolidate.expense_volatility(cons).collect()}
    assert vol == {"ALFA": 141.42, "BETA": 14.14, "ALFA NOVA": None, "DELTA SAÚDE": None}
    rejects = [tuple(r) for r in consolidate.invalid_cnpj_report(facts).collect()]
    assert rejects == [("11222333000182", "100004", "GAMA")]
    pairs = [tuple(r) for r in consolidate.name_conflict_pairs(facts).collect()]
    assert pairs == [("11222333000181", "ALFA", "ALFA NOVA", 3, 2025, Decimal("100.00"), Decimal("70.00"))]
    audit = [(r.cnpj, list(r.conflict_columns), r.n_rows) for r in registry_audit(registry.df).collect()]
    assert audit == [("11222333000181", ["reg_id", "state"], 2)]
    assert tuple(registry_conflict_stats(registry.df).first()) == (1, 1)
