"""Shared pieces of the reference SQL that states what the jobs return.

The SQL runs on DuckDB over the staged tables registered as views under
their own names (``ledger_lines``, ``operator_registry``, ...).  It is
written independently of the Spark plans, straight from the rules each job
documents, so the tests can compare the two.
"""

from __future__ import annotations

from sinistral.constants import CLAIMS_ACCOUNT, CNPJ_WEIGHTS_FIRST, CNPJ_WEIGHTS_SECOND


def _check_digit_sql(digits: str, weights: tuple[int, ...]) -> str:
    terms = " + ".join(f"{w} * coalesce(try_cast(substr({digits}, {i}, 1) AS INTEGER), 0)" for i, w in enumerate(weights, 1))
    return f"(({terms}) * 10 % 11 % 10)"


def cnpj_valid_sql(digits: str) -> str:
    """SQL truth of the two-check-digit rule on a digits-only column (null-safe, never null)."""
    d13 = f"try_cast(substr({digits}, 13, 1) AS INTEGER)"
    d14 = f"try_cast(substr({digits}, 14, 1) AS INTEGER)"
    return (
        f"coalesce(length({digits}) = 14 AND {digits} <> repeat(substr({digits}, 1, 1), 14) "
        f"AND {_check_digit_sql(digits, CNPJ_WEIGHTS_FIRST)} = {d13} "
        f"AND {_check_digit_sql(digits, CNPJ_WEIGHTS_SECOND)} = {d14}, false)"
    )


def parse_sql(text: str) -> str:
    """SQL of a balance text parsed to a half-even two-place decimal, or null."""
    cleaned = f"regexp_replace(replace({text}, ',', '.'), '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({cleaned}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN try_cast(round_even(try_cast({cleaned} AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END)"
    )


def half_even_mean_sql(expense: str) -> str:
    """SQL of the half-even two-place mean of non-null decimal(18,2) values, via integer cents."""
    s = f"sum(CAST({expense} * 100 AS HUGEINT))"
    n = f"count({expense})"
    q = f"(abs({s}) // {n})"
    r = f"(abs({s}) % {n})"
    m = f"({q} + CASE WHEN 2 * {r} > {n} OR (2 * {r} = {n} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return f"(CASE WHEN {n} > 0 THEN CAST(sign({s}) * {m} / 100.0 AS DECIMAL(18,2)) END)"


ACCOUNT_SQL = "'" + CLAIMS_ACCOUNT.replace("'", "''") + "'"

REGISTRY_CTE = f"""
registry AS (
    SELECT ord, registro_operadora AS reg_id, cnpj, razao_social AS legal_name,
           modalidade AS modality, uf AS state,
           regexp_replace(registro_operadora, '^0+', '') AS reg_key,
           regexp_replace(cnpj, '[^0-9]', '', 'g') AS digits
    FROM operator_registry
),
registry_v AS (
    SELECT *, {cnpj_valid_sql('digits')} AS valid FROM registry
)"""

ARCHIVES_CTE = """
archives AS (
    SELECT archive, CAST(substr(archive, 1, 1) AS INTEGER) AS quarter, CAST(substr(archive, 3, 4) AS INTEGER) AS year
    FROM (SELECT DISTINCT archive FROM ledger_lines)
    WHERE regexp_full_match(archive, '[0-9]T[0-9]{4}\\.zip')
),
selected AS (
    SELECT * FROM archives WHERE year = (SELECT max(year) FROM archives) ORDER BY archive DESC LIMIT 3
)"""

CURRENT_CLAIMS_CTE = f"""
latest AS (
    SELECT archive, member, max(landed_at) AS landed_at FROM ledger_lines GROUP BY archive, member
),
current_claims AS (
    SELECT DISTINCT l.archive, l.member, l.line_no, l.landed_at, l.reg_ans, l.vl_saldo_inicial, l.vl_saldo_final, l.data
    FROM ledger_lines l JOIN latest t ON l.archive = t.archive AND l.member = t.member AND l.landed_at = t.landed_at
    WHERE l.descricao = {ACCOUNT_SQL}
),
parsed AS (
    SELECT *, {parse_sql('vl_saldo_inicial')} AS opening, {parse_sql('vl_saldo_final')} AS closing,
           try_cast({parse_sql('vl_saldo_final')} - {parse_sql('vl_saldo_inicial')} AS DECIMAL(18,2)) AS expense
    FROM current_claims
)"""


def facts_cte(scope: str) -> str:
    """CTEs ending in ``facts``; ``scope`` is ``selected`` (latest three archives) or ``archives`` (all)."""
    return f"""WITH {REGISTRY_CTE},{ARCHIVES_CTE},{CURRENT_CLAIMS_CTE},
facts AS (
    SELECT p.archive, p.member, p.line_no, r.ord, r.reg_id, r.cnpj, r.legal_name, p.expense,
           s.quarter, s.year, r.valid, p.landed_at
    FROM parsed p JOIN {scope} s ON p.archive = s.archive
    JOIN registry_v r ON regexp_replace(p.reg_ans, '^0+', '') = r.reg_key
)"""


CONSOLIDATE_SELECT = f"""
    SELECT cnpj, legal_name, CAST(quarter AS INTEGER) AS quarter, CAST(year AS INTEGER) AS year,
           CAST(coalesce(sum(expense), 0) AS DECIMAL(28,2)) AS total_expense,
           {half_even_mean_sql('expense')} AS mean_expense
    FROM facts
    WHERE valid AND legal_name IS NOT NULL AND quarter IS NOT NULL AND year IS NOT NULL
    GROUP BY cnpj, legal_name, quarter, year"""

FIRST_FACTS_CTE = """
firsts AS (
    SELECT cnpj, legal_name, count(*) AS n_facts,
           arg_min(struct_pack(expense := expense, quarter := quarter, year := year),
                   struct_pack(y := -year, q := -quarter, m := member, l := line_no, o := ord)) AS first,
           min(struct_pack(y := -year, q := -quarter, m := member, l := line_no, o := ord)) AS first_key
    FROM facts WHERE cnpj IS NOT NULL AND legal_name IS NOT NULL
    GROUP BY cnpj, legal_name
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY cnpj ORDER BY first_key, legal_name) AS INTEGER) AS first_rank
    FROM firsts
)"""
