"""Column functions on hand-picked values, including odd ones."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from sinistral.functions.cnpj import cnpj_defect, cnpj_digits, cnpj_invalid_reason, cnpj_is_valid
from sinistral.functions.money import parse_balance
from sinistral.functions.period import archive_period, parse_ledger_date
from sinistral.functions.text import loose_description, registration_key


def _one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_cnpj_validity(spark):
    valid = ["11222333000181", "11.222.333/0001-81", "00123456000149"]
    invalid = ["11222333000171", "11222333000182", "00000000000000", "123456000149", "11222333000181.0", "", None]
    got = _one_col(spark, valid + invalid, lambda c: cnpj_is_valid(cnpj_digits(c)))
    assert got == [True] * len(valid) + [False] * len(invalid)


def test_cnpj_reasons_and_defects(spark):
    values = [None, "11222333000181", "11.222.333/0001-81", "123456000149", "1234", "11111111111111", "11222333000182"]
    reasons = _one_col(spark, values, lambda c: cnpj_invalid_reason(c, cnpj_digits(c)))
    assert reasons == ["missing", None, None, "length", "length", "repeated_digit", "check_digit"]
    defects = _one_col(spark, values, lambda c: cnpj_defect(c, cnpj_digits(c)))
    assert defects == ["missing", "valid", "formatted", "lost_zeros", "length", "repeated_digit", "check_digit"]


def test_parse_balance(spark):
    texts = ["1234,56", " 1,5 ", "1e3", "1.234", "-0,125", "1.234,56", "abc", "inf", "NaN", "", "-", "#REF!", "n/d", None, "0.125", "1,015"]
    want = ["1234.56", "1.50", "1000.00", "1.23", "-0.12", None, None, None, None, None, None, None, None, None, "0.12", "1.02"]
    got = _one_col(spark, texts, parse_balance)
    assert got == [Decimal(w) if w is not None else None for w in want]


def test_archive_period(spark):
    names = ["3T2025.zip", "x_1T2024_v2.zip", "0T2025.zip", "dados.zip", "7T2020.zip"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    q, y = archive_period(F.col("n"), default_year=F.lit(2023))
    got = [(r[0], r[1]) for r in df.select(q, y).collect()]
    assert got == [(3, 2025), (1, 2024), (None, 2025), (None, 2023), (7, 2020)]


def test_ledger_dates(spark):
    got = _one_col(spark, ["2025-07-01", "01/07/2025", "2025/07/01", None, "31/02/2025"], parse_ledger_date)
    assert [str(d) if d else None for d in got] == ["2025-07-01", "2025-07-01", None, None, None]


def test_keys(spark):
    assert _one_col(spark, ["000701", "701", None, "0"], registration_key) == ["701", "701", None, ""]
    # A no-break space and a plain space both vanish; case folds.
    assert _one_col(spark, ["Despesas com Eventos / Sinistros ", "DESPESAS COM EVENTOS/SINISTROS"], loose_description) == [
        "despesascomeventos/sinistros",
        "despesascomeventos/sinistros",
    ]


def test_balances_with_odd_spaces_and_long_fractions(spark):
    cases = {
        "\x0b1,50\u00a0": "1.50", "\u2003-2 ": "-2.00", "0,0149999999999999999999": "0.01", "0,01500000000000000000000": "0.02",
        "0,02500000000000000000001": "0.03", "0,025000000000000000000000": "0.02", "-0,0150000000000000000001": "-0.02", "1 0": None,
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", parse_balance("t").alias("v")).collect()
    assert {r.t: r.v and str(r.v) for r in rows} == cases
