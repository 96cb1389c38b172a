"""Jobs that reconcile accounts, quarters, tax IDs and restated totals, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sinistral.functions.period import is_archive_name
from sinistral.operators import reconcile, restatements
from sinistral.operators.joins import Dimension
from sinistral.plans import inputs
from sinistral.plans.sql_fragments import ACCOUNT_SQL, ARCHIVES_CTE, CURRENT_CLAIMS_CTE, REGISTRY_CTE, cnpj_valid_sql, parse_sql
from sinistral.session import work_dir, write_table


def nested_claims_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims expense that is summed twice because an account and its sub-accounts both carry the claims description."""
    return reconcile.nested_accounts(inputs.lines(spark, data_dir))


def balance_continuity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where an account does not open a quarter with the balance it closed the last one with."""
    return reconcile.balance_continuity(inputs.lines(spark, data_dir))


def tax_id_recovery_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims expense per repaired tax ID; writes the repairs and the facts' rows that stay invalid."""
    base = inputs.registry(spark, data_dir)
    registry = Dimension(reconcile.with_company(base.df), base.broadcastable)
    folder = work_dir(spark, "tax-id-recovery")
    changed = registry.df.filter(F.col("company_valid") & (F.col("company") != F.col("cnpj")))
    write_table(changed.select("cnpj", "company").distinct(), folder, "repairs")
    facts = inputs.all_facts(spark, data_dir).select("cnpj", "reg_id", "legal_name").distinct()
    write_table(reconcile.with_company(facts).filter("not company_valid").drop("company", "company_valid"), folder, "rejects")
    lines = inputs.lines(spark, data_dir).filter(is_archive_name("archive"))
    return reconcile.expense_by_company(lines, registry)


def expense_restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quarterly claims total with the period in which it was the known one."""
    return restatements.restatement_history(restatements.expense_changes(inputs.lines(spark, data_dir), inputs.registry(spark, data_dir)))


_REG_KEY = "regexp_replace(reg_ans, '^0+', '')"

NESTED_CLAIMS_ACCOUNTS_SQL = f"""WITH latest AS (
    SELECT archive, member, max(landed_at) AS landed_at FROM ledger_lines GROUP BY archive, member
),
claims AS (
    SELECT DISTINCT l.archive, l.member, l.line_no, {_REG_KEY} AS reg_key, cd_conta,
           {parse_sql('vl_saldo_final')} - {parse_sql('vl_saldo_inicial')} AS expense
    FROM ledger_lines l JOIN latest USING (archive, member, landed_at)
    WHERE descricao = {ACCOUNT_SQL} AND reg_ans IS NOT NULL
),
marked AS (
    SELECT *, EXISTS (SELECT 1 FROM claims s WHERE s.archive = c.archive AND s.reg_key = c.reg_key
                      AND starts_with(s.cd_conta, c.cd_conta) AND length(s.cd_conta) > length(c.cd_conta)) AS parent
    FROM claims c
)
SELECT archive, reg_key, CAST(coalesce(sum(expense), 0) AS DECIMAL(28,2)) AS total_expense,
       CAST(coalesce(sum(expense) FILTER (NOT parent), 0) AS DECIMAL(28,2)) AS detail_expense,
       coalesce(list_sort(list(DISTINCT cd_conta) FILTER (parent)), []) AS parent_accounts
FROM marked GROUP BY archive, reg_key"""

BALANCE_CONTINUITY_CHECK_SQL = f"""WITH latest AS (
    SELECT archive, member, max(landed_at) AS landed_at FROM ledger_lines GROUP BY archive, member
),
every AS (
    SELECT DISTINCT l.archive, l.member, l.line_no, {_REG_KEY} AS reg_key, cd_conta,
           CAST(substr(l.archive, 3, 4) AS INTEGER) AS year, CAST(substr(l.archive, 1, 1) AS INTEGER) AS quarter,
           {parse_sql('vl_saldo_inicial')} AS opening, {parse_sql('vl_saldo_final')} AS closing
    FROM ledger_lines l JOIN latest USING (archive, member, landed_at)
    WHERE regexp_full_match(l.archive, '[1-4]T[0-9]{{4}}\\.zip') AND reg_ans IS NOT NULL
),
sums AS (
    SELECT reg_key, cd_conta, year, quarter, coalesce(sum(opening), 0) AS opening, coalesce(sum(closing), 0) AS closing,
           count(*) - count(opening) AS no_opening, count(*) - count(closing) AS no_closing
    FROM every GROUP BY ALL
)
SELECT t.reg_key, t.cd_conta, t.year, t.quarter, CAST(p.closing AS DECIMAL(28,2)) AS prev_closing, CAST(t.opening AS DECIMAL(28,2)) AS opening,
       CAST(t.opening - p.closing AS DECIMAL(28,2)) AS gap, t.no_opening + p.no_closing AS n_unread
FROM sums t JOIN sums p ON t.reg_key = p.reg_key AND t.cd_conta = p.cd_conta AND t.year * 4 + t.quarter = p.year * 4 + p.quarter + 1"""

_BARE = "regexp_replace(regexp_replace(regexp_replace(cnpj, '^\\s+|\\s+$', '', 'g'), '\\.0$', ''), '[^0-9]', '', 'g')"

TAX_ID_RECOVERY_RUN_SQL = f"""WITH {REGISTRY_CTE},{ARCHIVES_CTE},{CURRENT_CLAIMS_CTE},
repaired AS (
    SELECT *, CASE WHEN length({_BARE}) BETWEEN 1 AND 13 THEN lpad({_BARE}, 14, '0') ELSE {_BARE} END AS company FROM registry_v
),
met AS (
    SELECT p.archive, p.member, p.line_no, s.quarter, s.year, r.company, any_value(p.expense) AS expense, bool_or(r.valid) AS as_filed
    FROM parsed p JOIN archives s USING (archive) JOIN repaired r ON {_REG_KEY} = r.reg_key
    WHERE {cnpj_valid_sql('r.company')} GROUP BY ALL
)
SELECT company, CAST(quarter AS INTEGER) AS quarter, CAST(year AS INTEGER) AS year,
       (SELECT arg_min(legal_name, ord) FROM repaired r WHERE r.company = met.company AND legal_name IS NOT NULL) AS legal_name,
       CAST(coalesce(sum(expense), 0) AS DECIMAL(28,2)) AS total_expense,
       CAST(coalesce(sum(expense) FILTER (NOT as_filed), 0) AS DECIMAL(28,2)) AS recovered_expense
FROM met GROUP BY company, quarter, year"""

# Works out all totals anew for each moment at which something landed, then joins equal neighbours.
EXPENSE_RESTATEMENT_HISTORY_SQL = f"""WITH {REGISTRY_CTE},
moments AS (
    SELECT landed_at AS moment, row_number() OVER (ORDER BY landed_at) AS no FROM (SELECT DISTINCT landed_at FROM ledger_lines)
),
latest AS (
    SELECT no, archive, member, max(landed_at) AS landed_at
    FROM (SELECT DISTINCT archive, member, landed_at FROM ledger_lines) JOIN moments ON landed_at <= moment GROUP BY ALL
),
claims AS (
    SELECT DISTINCT archive, member, line_no, landed_at, {_REG_KEY} AS reg_key,
           try_cast({parse_sql('vl_saldo_final')} - {parse_sql('vl_saldo_inicial')} AS DECIMAL(18,2)) AS expense
    FROM ledger_lines WHERE descricao = {ACCOUNT_SQL} AND regexp_full_match(archive, '[0-9]T[0-9]{{4}}\\.zip')
),
totals AS (
    SELECT no, r.cnpj, r.legal_name, CAST(substr(archive, 1, 1) AS INTEGER) AS quarter, CAST(substr(archive, 3, 4) AS INTEGER) AS year,
           coalesce(sum(expense), 0) AS total
    FROM latest JOIN claims USING (archive, member, landed_at) JOIN registry_v r USING (reg_key)
    WHERE r.valid AND r.legal_name IS NOT NULL GROUP BY ALL
),
marked AS (
    SELECT *, CASE WHEN lag(no) OVER own = no - 1 AND lag(total) OVER own = total THEN 0 ELSE 1 END AS starts
    FROM totals WINDOW own AS (PARTITION BY cnpj, legal_name, quarter, year ORDER BY no)
),
runs AS (
    SELECT *, sum(starts) OVER (PARTITION BY cnpj, legal_name, quarter, year ORDER BY no) AS run FROM marked
),
periods AS (
    SELECT cnpj, legal_name, quarter, year, total, min(no) AS first, max(no) AS last FROM runs GROUP BY cnpj, legal_name, quarter, year, total, run
)
SELECT cnpj, legal_name, quarter, year, f.moment AS known_from, n.moment AS known_to, CAST(total AS DECIMAL(28,2)) AS total_expense
FROM periods JOIN moments f ON f.no = first LEFT JOIN moments n ON n.no = last + 1"""
