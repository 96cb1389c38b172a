"""Claims facts of staged ledger lines and their consolidations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sinistral.operators import analytics, consolidate
from sinistral.operators.enrich import checked_enrichment, enrich_consolidated, enrichment_row_guard as guard_counts
from sinistral.operators.facts import FACT_COLUMNS, match_registry, selected_claims_lines
from sinistral.operators.ledger import claims_only, derive_line_expense as line_expense, with_archive_period, with_expense
from sinistral.constants import UNMATCHED_SENTINEL as _SENTINEL
from sinistral.plans import inputs
from sinistral.plans.registry_jobs import write_registry_audit
from sinistral.plans.run import write_consolidation
from sinistral.plans.sql_fragments import ACCOUNT_SQL, CONSOLIDATE_SELECT, FIRST_FACTS_CTE, facts_cte, parse_sql
from sinistral.session import cut_lineage, work_dir, write_table


def filter_claims_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger lines of the claims account, matched on the exact description text."""
    return claims_only(inputs.lines(spark, data_dir))


def derive_line_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered claims line with parsed balances and expense = closing - opening."""
    return line_expense(inputs.lines(spark, data_dir))


def expense_facts_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current claims lines of the three latest archives matched to every registry row of their registration."""
    return inputs.selected_facts(spark, data_dir).select(*FACT_COLUMNS)


def split_valid_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact with ``valid``, the tax-ID check of its registry row (false when null)."""
    return inputs.selected_facts(spark, data_dir).select(*FACT_COLUMNS, "valid")


def quarterly_sum_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and mean claims expense per validly identified company, name and quarter."""
    return consolidate.quarterly_sum_mean(inputs.selected_facts(spark, data_dir))


def consolidate_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consolidated table of the latest quarters; writes it with its three side reports."""
    return write_consolidation(inputs.selected_facts(spark, data_dir), work_dir(spark, "consolidation"))


def expense_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of each company's quarterly totals over the latest quarters."""
    return consolidate.expense_volatility(quarterly_sum_mean(spark, data_dir)).drop("n_quarters")


def consolidate_all_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidation over every quarterly archive on hand."""
    return consolidate.quarterly_sum_mean(inputs.all_facts(spark, data_dir))


def volatility_all_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard deviation of each company's quarterly totals over every archived quarter."""
    return consolidate.expense_volatility(consolidate_all_quarters(spark, data_dir))


def invalid_cnpj_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (cnpj, reg_id, legal_name) of facts whose tax ID fails validation."""
    return consolidate.invalid_cnpj_report(inputs.selected_facts(spark, data_dir))


def rank_names_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tax ID's legal names ordered by their first fact."""
    return consolidate.rank_names_first_seen(inputs.selected_facts(spark, data_dir)).drop("first")


def name_conflict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of legal names of one tax ID, with a period and each name's first amount."""
    return consolidate.name_conflict_pairs(inputs.selected_facts(spark, data_dir))


def multi_name_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts whose tax ID appears with more than one legal name.

    The tax-ID list is a subset of the registry's, so it is broadcast when
    the registry is; otherwise the semi-join shuffles with skew splitting.
    """
    reg = inputs.registry(spark, data_dir)
    facts = cut_lineage(inputs.selected_facts(spark, data_dir))
    cnpjs = consolidate.multi_name_cnpjs(facts)
    side = F.broadcast(cnpjs) if reg.broadcastable else cnpjs
    return facts.join(side, "cnpj", "left_semi").select(*FACT_COLUMNS)


def preview_per_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten facts of each selected archive."""
    facts = inputs.selected_facts(spark, data_dir).select(*FACT_COLUMNS)
    return analytics.preview_per_archive(facts)


def enrich_consolidated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated expenses with registration, kind and state of the first registry row per tax ID.

    Audits the registry first, fails if a row was added or lost, and writes the table.
    """
    registry, folder = inputs.registry(spark, data_dir), work_dir(spark, "enrichment")
    write_registry_audit(registry.df, folder)
    consolidated = cut_lineage(quarterly_sum_mean(spark, data_dir))
    return write_table(checked_enrichment(consolidated, registry), folder, "enriched")


def enrichment_row_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts before and after enrichment, and with the undeduplicated registry."""
    reg = inputs.registry(spark, data_dir)
    consolidated = cut_lineage(quarterly_sum_mean(spark, data_dir))
    return guard_counts(consolidated, enrich_consolidated(consolidated, reg), reg)


def operator_quarter_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter-over-quarter change of each company's total across archived quarters."""
    return analytics.operator_quarter_change(cut_lineage(consolidate_all_quarters(spark, data_dir)))


def expense_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each company's quarterly total is against its own quarters: mean, deviation and z-score."""
    return analytics.expense_outlier_scores(consolidate_all_quarters(spark, data_dir))


def expense_by_state_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expense of the latest quarters by state and kind of operator."""
    return analytics.expense_by_state_modality(enrich_consolidated(quarterly_sum_mean(spark, data_dir), inputs.registry(spark, data_dir)))


def top_operators_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten companies with the largest total in each selected quarter."""
    return analytics.top_operators_by_quarter(quarterly_sum_mean(spark, data_dir))


def operator_expense_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's share of its quarter's total expense."""
    return analytics.operator_expense_share(cut_lineage(quarterly_sum_mean(spark, data_dir)))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each stage of the quarterly job, per archive where the stage is per archive.

    The current claims lines are checkpointed and the facts built from them, so the ledger is read for them once.
    """
    reg = inputs.registry(spark, data_dir)
    found, archives = selected_claims_lines(inputs.lines(spark, data_dir))
    claims, archives = cut_lineage(found), archives.select("archive")
    facts = cut_lineage(match_registry(with_archive_period(with_expense(claims)), reg))

    def whole(stage: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count("*").alias("n")).select(F.lit(stage).alias("stage"), F.lit(None).cast("string").alias("archive"), "n")

    per_archive_claims = claims.groupBy("archive").agg(F.count("*").alias("claims_lines"))
    per_archive_facts = facts.groupBy("archive").agg(
        F.count("*").alias("fact_rows"), F.count_if("valid").alias("valid_fact_rows")
    )
    per_archive = (
        F.broadcast(archives)
        .join(per_archive_claims, "archive", "left")
        .join(per_archive_facts, "archive", "left")
    )
    stacked = per_archive.select(
        "archive",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("stage"), F.coalesce(F.col(s), F.lit(0)).cast("long").alias("n"))
                    for s in ("claims_lines", "fact_rows", "valid_fact_rows")
                ]
            )
        ).alias("s"),
    ).select("s.stage", "archive", "s.n")
    registry_rows = reg.df
    parts = [
        whole("registry_rows", registry_rows),
        whole("registry_cnpjs", registry_rows.filter(F.col("cnpj").isNotNull()).select("cnpj").distinct()),
        stacked,
        whole("distinct_rejects", consolidate.invalid_cnpj_report(facts)),
        whole("consolidated_rows", consolidate.quarterly_sum_mean(facts)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("stage", "archive", F.col("n").cast("long"))


# Reference SQL (DuckDB, staged tables as views) stating what the jobs above return.

_FACT_COLS = "archive, member, line_no, ord, reg_id, cnpj, legal_name, expense, quarter, year"

FILTER_CLAIMS_ACCOUNT_SQL = f"SELECT * FROM ledger_lines WHERE descricao = {ACCOUNT_SQL}"

DERIVE_LINE_EXPENSE_SQL = f"""
SELECT archive, member, line_no, landed_at,
       {parse_sql('vl_saldo_inicial')} AS opening, {parse_sql('vl_saldo_final')} AS closing,
       try_cast({parse_sql('vl_saldo_final')} - {parse_sql('vl_saldo_inicial')} AS DECIMAL(18,2)) AS expense
FROM (SELECT DISTINCT archive, member, line_no, landed_at, vl_saldo_inicial, vl_saldo_final
      FROM ledger_lines WHERE descricao = {ACCOUNT_SQL})"""

EXPENSE_FACTS_FROM_LINES_SQL = facts_cte("selected") + f"\nSELECT {_FACT_COLS} FROM facts"

SPLIT_VALID_FACTS_SQL = facts_cte("selected") + f"\nSELECT {_FACT_COLS}, valid FROM facts"

QUARTERLY_SUM_MEAN_SQL = facts_cte("selected") + CONSOLIDATE_SELECT

CONSOLIDATE_ALL_QUARTERS_SQL = facts_cte("archives") + CONSOLIDATE_SELECT

EXPENSE_VOLATILITY_SQL = facts_cte("selected") + f""",
cons AS ({CONSOLIDATE_SELECT})
SELECT cnpj, legal_name, round_even(stddev_samp(CAST(total_expense AS DOUBLE)), 2) AS stddev_expense
FROM cons GROUP BY cnpj, legal_name"""

VOLATILITY_ALL_QUARTERS_SQL = facts_cte("archives") + f""",
cons AS ({CONSOLIDATE_SELECT})
SELECT cnpj, legal_name, round_even(stddev_samp(CAST(total_expense AS DOUBLE)), 2) AS stddev_expense,
       count(*) AS n_quarters
FROM cons GROUP BY cnpj, legal_name"""

INVALID_CNPJ_REPORT_SQL = facts_cte("selected") + "\nSELECT DISTINCT cnpj, reg_id, legal_name FROM facts WHERE NOT valid"

RANK_NAMES_FIRST_SEEN_SQL = facts_cte("selected") + f",{FIRST_FACTS_CTE}\nSELECT cnpj, legal_name, first_rank, n_facts FROM ranked"

NAME_CONFLICT_PAIRS_SQL = facts_cte("selected") + f""",{FIRST_FACTS_CTE}
SELECT a.cnpj, a.legal_name AS legal_name_1, b.legal_name AS legal_name_2,
       CAST(a.first.quarter AS INTEGER) AS quarter, CAST(a.first.year AS INTEGER) AS year,
       a.first.expense AS expense_1, b.first.expense AS expense_2
FROM ranked a JOIN ranked b ON a.cnpj = b.cnpj AND a.first_rank < b.first_rank"""

MULTI_NAME_FACT_ROWS_SQL = facts_cte("selected") + f"""
SELECT {_FACT_COLS} FROM facts
WHERE cnpj IN (SELECT cnpj FROM facts WHERE cnpj IS NOT NULL AND legal_name IS NOT NULL
               GROUP BY cnpj HAVING count(DISTINCT legal_name) >= 2)"""

PREVIEW_PER_ARCHIVE_SQL = facts_cte("selected") + f"""
SELECT * FROM (
    SELECT {_FACT_COLS},
           CAST(row_number() OVER (PARTITION BY archive ORDER BY member, line_no, ord) AS INTEGER) AS rank
    FROM facts) WHERE rank <= 10"""

_FIRST_REGISTRY = """
first_reg AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY ord) AS n
                   FROM registry WHERE cnpj IS NOT NULL) WHERE n = 1
)"""

_SENTINEL_SQL = "'" + _SENTINEL.replace("'", "''") + "'"

ENRICH_CONSOLIDATED_SQL = facts_cte("selected") + f""",
cons AS ({CONSOLIDATE_SELECT}),{_FIRST_REGISTRY}
SELECT c.*, coalesce(f.reg_id, {_SENTINEL_SQL}) AS reg_id, coalesce(f.modality, {_SENTINEL_SQL}) AS modality,
       coalesce(f.state, {_SENTINEL_SQL}) AS state
FROM cons c LEFT JOIN first_reg f ON c.cnpj = f.cnpj"""

ENRICHMENT_ROW_GUARD_SQL = facts_cte("selected") + f""",
cons AS ({CONSOLIDATE_SELECT}),{_FIRST_REGISTRY},
enriched AS (SELECT c.* FROM cons c LEFT JOIN first_reg f ON c.cnpj = f.cnpj),
raw AS (SELECT c.* FROM cons c LEFT JOIN registry r ON c.cnpj = r.cnpj)
SELECT (SELECT count(*) FROM cons) AS n_consolidated, (SELECT count(*) FROM enriched) AS n_enriched,
       (SELECT count(*) FROM raw) AS n_raw_join,
       (SELECT count(*) FROM cons) = (SELECT count(*) FROM enriched) AS ok"""

OPERATOR_QUARTER_CHANGE_SQL = facts_cte("archives") + f""",
cons AS ({CONSOLIDATE_SELECT})
SELECT c.*, p.total_expense AS prev_total,
       CAST(c.total_expense - p.total_expense AS DECIMAL(28,2)) AS change,
       CASE WHEN p.total_expense <> 0 THEN CAST(c.total_expense - p.total_expense AS DOUBLE) / CAST(p.total_expense AS DOUBLE) END AS growth
FROM cons c LEFT JOIN cons p
  ON c.cnpj = p.cnpj AND c.legal_name = p.legal_name
 AND p.year * 4 + p.quarter = c.year * 4 + c.quarter - 1"""

EXPENSE_OUTLIER_SCORES_SQL = facts_cte("archives") + f""",
cons AS ({CONSOLIDATE_SELECT}),
stats AS (
    SELECT *, avg(CAST(total_expense AS DOUBLE)) OVER w AS company_mean,
           stddev_samp(CAST(total_expense AS DOUBLE)) OVER w AS company_stddev,
           count(*) OVER w AS n_quarters
    FROM cons WINDOW w AS (PARTITION BY cnpj, legal_name)
)
SELECT *, CASE WHEN company_stddev <> 0
               THEN (CAST(total_expense AS DOUBLE) - company_mean) / company_stddev END AS zscore
FROM stats"""

EXPENSE_BY_STATE_MODALITY_SQL = f"""
WITH enriched AS ({ENRICH_CONSOLIDATED_SQL})
SELECT year, quarter, state, modality, count(DISTINCT cnpj) AS n_companies,
       CAST(sum(total_expense) AS DECIMAL(28,2)) AS total_expense
FROM enriched GROUP BY year, quarter, state, modality"""

TOP_OPERATORS_BY_QUARTER_SQL = facts_cte("selected") + f""",
cons AS ({CONSOLIDATE_SELECT})
SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY year, quarter
                                      ORDER BY total_expense DESC, cnpj, legal_name) AS INTEGER) AS rank
    FROM cons) WHERE rank <= 10"""

OPERATOR_EXPENSE_SHARE_SQL = facts_cte("selected") + f""",
cons AS ({CONSOLIDATE_SELECT}),
tot AS (SELECT year, quarter, sum(total_expense) AS qt FROM cons GROUP BY year, quarter)
SELECT c.*, CASE WHEN t.qt <> 0 THEN CAST(c.total_expense AS DOUBLE) / CAST(t.qt AS DOUBLE) END AS share
FROM cons c JOIN tot t USING (year, quarter)"""

STAGE_COUNTS_SQL = facts_cte("selected") + f""",
cons AS ({CONSOLIDATE_SELECT})
SELECT 'registry_rows' AS stage, CAST(NULL AS VARCHAR) AS archive, count(*) AS n FROM operator_registry
UNION ALL SELECT 'registry_cnpjs', NULL, count(DISTINCT cnpj) FROM operator_registry
UNION ALL SELECT 'claims_lines', s.archive, (SELECT count(*) FROM parsed p WHERE p.archive = s.archive) FROM selected s
UNION ALL SELECT 'fact_rows', s.archive, (SELECT count(*) FROM facts f WHERE f.archive = s.archive) FROM selected s
UNION ALL SELECT 'valid_fact_rows', s.archive, (SELECT count(*) FROM facts f WHERE f.archive = s.archive AND f.valid) FROM selected s
UNION ALL SELECT 'distinct_rejects', NULL, (SELECT count(*) FROM (SELECT DISTINCT cnpj, reg_id, legal_name FROM facts WHERE NOT valid))
UNION ALL SELECT 'consolidated_rows', NULL, (SELECT count(*) FROM cons)"""
