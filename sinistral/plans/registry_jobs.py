"""Checks of the operator registry on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sinistral.operators import registry_audit as audit
from sinistral.session import work_dir, write_table
from sinistral.sources import tables
from sinistral.sources.registry import canonical_registry, registry_quarantine
from sinistral.operators.registry_audit import REGISTRY_COLUMNS
from sinistral.plans.sql_fragments import REGISTRY_CTE, cnpj_valid_sql


def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical_registry(tables.operator_registry(spark, data_dir))


def cnpj_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct tax-ID text of the registry with its digits and the result of the two-check-digit rule."""
    return audit.cnpj_validation(_registry(spark, data_dir))


def registry_first_per_cnpj(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first registry row, in file order, of each tax-ID text."""
    return audit.first_per_cnpj(_registry(spark, data_dir)).select(*REGISTRY_COLUMNS)


def duplicate_cnpj_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows whose tax-ID text occurs on several rows, numbered in file order."""
    return audit.duplicate_cnpj_rows(_registry(spark, data_dir))


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated tax IDs whose registration, kind or state disagree; writes the wide report and the counts."""
    return write_registry_audit(_registry(spark, data_dir), work_dir(spark, "registry-audit"))


def write_registry_audit(registry: DataFrame, folder: str) -> DataFrame:
    """Write ``conflicts``, ``conflicts_wide`` and ``conflict_counts`` tables to ``folder``; returns the conflicts."""
    write_table(audit.registry_conflicts_wide(registry), folder, "conflicts_wide")
    write_table(audit.registry_conflict_stats(registry), folder, "conflict_counts")
    return write_table(audit.registry_audit(registry), folder, "conflicts")


def registry_conflicts_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conflict report spread over three numbered registry rows per tax ID."""
    return audit.registry_conflicts_wide(_registry(spark, data_dir))


def registry_conflict_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of repeated and of conflicting tax IDs."""
    return audit.registry_conflict_stats(_registry(spark, data_dir))


def cnpj_defect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows counted by what is wrong with their tax ID."""
    return audit.cnpj_defect_profile(_registry(spark, data_dir))


def operator_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows grouped transitively by shared tax IDs or registration numbers."""
    return audit.operator_identity_groups(_registry(spark, data_dir))


def registry_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry row in canonical form with the reason its tax ID is rejected, or null.

    Writes the ``accepted`` and the ``quarantined`` rows as tables of their own.
    """
    return write_registry_ingest(_registry(spark, data_dir), work_dir(spark, "registry-ingest"))


def write_registry_ingest(registry: DataFrame, folder: str) -> DataFrame:
    """Write both kinds of rows to ``folder``; returns all of them."""
    judged = registry_quarantine(registry)
    accepted = write_table(judged.filter("reason is null"), folder, "accepted")
    return accepted.unionByName(write_table(judged.filter("reason is not null"), folder, "quarantined"))


# Reference SQL (DuckDB, staged tables as views) stating what the jobs above return.
_REG_COLS = "ord, reg_id, cnpj, legal_name, modality, state"

CNPJ_VALIDATION_SQL = f"WITH {REGISTRY_CTE}\nSELECT DISTINCT cnpj, digits, valid FROM registry_v WHERE cnpj IS NOT NULL"

REGISTRY_FIRST_PER_CNPJ_SQL = f"""WITH {REGISTRY_CTE}
SELECT {_REG_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY ord) AS n FROM registry WHERE cnpj IS NOT NULL)
WHERE n = 1"""

DUPLICATE_CNPJ_ROWS_SQL = f"""WITH {REGISTRY_CTE}
SELECT * FROM (
    SELECT {_REG_COLS}, CAST(row_number() OVER (PARTITION BY cnpj ORDER BY ord) AS INTEGER) AS dup_no,
           count(*) OVER (PARTITION BY cnpj) AS n_rows
    FROM registry WHERE cnpj IS NOT NULL)
WHERE n_rows >= 2"""

_AUDIT_CTE = f"""WITH {REGISTRY_CTE},
groups AS (
    SELECT cnpj, count(*) AS n_rows, count(DISTINCT reg_id) AS n_reg, count(DISTINCT modality) AS n_mod,
           count(DISTINCT state) AS n_state
    FROM registry WHERE cnpj IS NOT NULL GROUP BY cnpj HAVING count(*) >= 2
),
audit AS (
    SELECT cnpj, n_rows,
           list_filter([CASE WHEN n_reg > 1 THEN 'reg_id' END, CASE WHEN n_mod > 1 THEN 'modality' END,
                        CASE WHEN n_state > 1 THEN 'state' END], lambda x: x IS NOT NULL) AS conflict_columns
    FROM groups
)"""

REGISTRY_AUDIT_SQL = _AUDIT_CTE + "\nSELECT cnpj, conflict_columns, n_rows FROM audit WHERE len(conflict_columns) > 0"


def _marked(col: str, n: int) -> str:
    return (
        f"max(CASE WHEN k = {n} THEN CASE WHEN list_contains(conflict_columns, '{col}') AND {col} IS NOT NULL "
        f"THEN {col} || ' [INCONSISTENTE]' ELSE {col} END END) AS {col}_{n}"
    )


REGISTRY_CONFLICTS_WIDE_SQL = _AUDIT_CTE + f""",
rows AS (
    SELECT r.*, a.conflict_columns, a.n_rows, row_number() OVER (PARTITION BY r.cnpj ORDER BY r.ord) AS k
    FROM registry r JOIN audit a ON r.cnpj = a.cnpj WHERE len(a.conflict_columns) > 0
)
SELECT cnpj, {", ".join(_marked(c, n) for n in (1, 2, 3) for c in ("reg_id", "modality", "state"))},
       array_to_string(any_value(conflict_columns), ', ') AS conflict_columns, any_value(n_rows) AS n_rows
FROM rows GROUP BY cnpj"""

REGISTRY_CONFLICT_STATS_SQL = _AUDIT_CTE + """
SELECT count(*) AS n_repeated, count(*) FILTER (WHERE len(conflict_columns) > 0) AS n_conflicting FROM audit"""

CNPJ_DEFECT_PROFILE_SQL = f"""WITH {REGISTRY_CTE}
SELECT defect, count(*) AS n FROM (
    SELECT CASE
        WHEN cnpj IS NULL THEN 'missing'
        WHEN {cnpj_valid_sql('digits')} AND cnpj = digits THEN 'valid'
        WHEN {cnpj_valid_sql('digits')} THEN 'formatted'
        WHEN length(digits) < 14 AND {cnpj_valid_sql("lpad(digits, 14, '0')")} THEN 'lost_zeros'
        WHEN length(digits) <> 14 THEN 'length'
        WHEN digits = repeat(substr(digits, 1, 1), 14) THEN 'repeated_digit'
        ELSE 'check_digit' END AS defect
    FROM registry)
GROUP BY defect"""

REGISTRY_INGEST_QUARANTINE_SQL = f"""WITH {REGISTRY_CTE}
SELECT ord, reg_id, cnpj, digits AS cnpj_digits, legal_name, modality, state,
       CASE WHEN cnpj IS NULL THEN 'missing'
            WHEN length(digits) <> 14 THEN 'length'
            WHEN digits = repeat(substr(digits, 1, 1), 14) THEN 'repeated_digit'
            WHEN NOT {cnpj_valid_sql('digits')} THEN 'check_digit' END AS reason
FROM registry"""

OPERATOR_IDENTITY_GROUPS_SQL = f"""WITH RECURSIVE {REGISTRY_CTE},
keys AS (
    SELECT ord, 'c:' || digits AS k FROM registry WHERE digits IS NOT NULL AND digits <> ''
    UNION ALL SELECT ord, 'r:' || reg_key FROM registry WHERE reg_key IS NOT NULL
),
edges AS (SELECT a.ord AS src, b.ord AS dst FROM keys a JOIN keys b ON a.k = b.k),
reach(src, dst) AS (
    SELECT ord, ord FROM registry
    UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
),
groups AS (SELECT src AS ord, min(dst) AS group_id FROM reach GROUP BY src)
SELECT ord, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups"""
