"""Facts to quarterly consolidations and their side reports.

Aggregations are partial (map-side) hash aggregations, so a company holding
a large share of all lines never lands in one task.  Name ranking and name
pairs work on distinct (tax ID, name) rows, whose number is bounded by the
registry, never on the facts themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sinistral.constants import MONEY, MONEY_SUM
from sinistral.operators.facts import fact_order_key
from sinistral.operators.registry_audit import number_within_groups

GROUP_KEYS = ["cnpj", "legal_name", "quarter", "year"]


def valid_facts(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("valid"))


def invalid_facts(facts: DataFrame) -> DataFrame:
    return facts.filter(~F.coalesce(F.col("valid"), F.lit(False)))


def exact_mean(total, count):
    """Half-even two-place mean; exact at any group size, as it divides whole cents and looks at the remainder."""
    cents = F.abs(total.cast("decimal(28,2)") * 100).cast("decimal(30,0)")
    n = F.nullif(count.cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
    rest = cents % n
    whole = ((cents - rest) / n).cast("decimal(30,0)")
    up = (2 * rest > n) | ((2 * rest == n) & (whole % 2 == 1))
    mean = (whole + F.when(up, 1).otherwise(0)) / 100
    return F.when(total < 0, -mean).otherwise(mean).try_cast(MONEY)


def quarterly_sum_mean(facts: DataFrame) -> DataFrame:
    """Total and mean expense per (cnpj, legal_name, quarter, year) of valid facts.

    Facts with a null name or period drop.  The total is 0 when every
    expense is null; the mean is over non-null expenses and null when none.
    """
    kept = valid_facts(facts).filter(
        F.col("legal_name").isNotNull() & F.col("quarter").isNotNull() & F.col("year").isNotNull()
    )
    agg = kept.groupBy(*GROUP_KEYS).agg(F.sum("expense").alias("_sum"), F.count("expense").alias("_n"))
    return agg.select(
        "cnpj",
        "legal_name",
        F.col("quarter").cast("int"),
        F.col("year").cast("int"),
        F.coalesce(F.col("_sum"), F.lit(0)).cast(MONEY_SUM).alias("total_expense"),
        exact_mean(F.col("_sum"), F.col("_n")).alias("mean_expense"),
    )


def expense_volatility(consolidated: DataFrame) -> DataFrame:
    """Sample standard deviation of each company's quarterly totals, half-even to 2 places.

    Quarters without a row are not zero-filled; one quarter gives null.
    """
    return consolidated.groupBy("cnpj", "legal_name").agg(
        F.bround(F.stddev_samp(F.col("total_expense").cast("double")), 2).alias("stddev_expense"),
        F.count("*").alias("n_quarters"),
    )


def invalid_cnpj_report(facts: DataFrame) -> DataFrame:
    """Distinct (cnpj, reg_id, legal_name) of facts whose tax ID is invalid or null."""
    return invalid_facts(facts).select("cnpj", "reg_id", "legal_name").distinct()


def rejects_first_seen(facts: DataFrame) -> DataFrame:
    """:func:`invalid_cnpj_report` with ``first_key``, which sorts the rows by their first fact."""
    return invalid_facts(facts).groupBy("cnpj", "reg_id", "legal_name").agg(F.min(fact_order_key()).alias("first_key"))


def name_first_facts(facts: DataFrame) -> DataFrame:
    """One row per non-null (cnpj, legal_name): its first fact in fact order and its fact count."""
    named = facts.filter(F.col("cnpj").isNotNull() & F.col("legal_name").isNotNull())
    first = F.min_by(F.struct("expense", "quarter", "year"), fact_order_key())
    return named.groupBy("cnpj", "legal_name").agg(
        F.min(fact_order_key()).alias("first_key"),
        first.alias("first"),
        F.count("*").alias("n_facts"),
    )


def rank_names_first_seen(facts: DataFrame) -> DataFrame:
    """Each tax ID's distinct names numbered from 1 by their first appearance among the facts."""
    firsts = name_first_facts(facts).withColumn("_order", F.struct("first_key", "legal_name"))
    # Skew-safe numbering: a tax ID with very many names is spread over many tasks.
    ranked = number_within_groups(firsts, "cnpj", "_order")
    return ranked.select(
        "cnpj",
        "legal_name",
        F.col("_pos").cast("int").alias("first_rank"),
        "n_facts",
        "first",
    )


def name_conflict_pairs(facts: DataFrame, with_ranks: bool = False) -> DataFrame:
    """Every pair of a tax ID's names (ranks i < j) with name i's first period and each name's first expense.

    ``with_ranks`` adds ``first_rank_1`` and ``first_rank_2``, which sort the pairs by first appearance.

    The pairs come from distinct names, whose count per tax ID is bounded by
    the registry rows sharing it.
    """
    ranked = rank_names_first_seen(facts)
    a = ranked.alias("a")
    b = ranked.alias("b")
    pairs = a.join(b, (F.col("a.cnpj") == F.col("b.cnpj")) & (F.col("a.first_rank") < F.col("b.first_rank")))
    return pairs.select(
        F.col("a.cnpj").alias("cnpj"),
        F.col("a.legal_name").alias("legal_name_1"),
        F.col("b.legal_name").alias("legal_name_2"),
        F.col("a.first.quarter").cast("int").alias("quarter"),
        F.col("a.first.year").cast("int").alias("year"),
        F.col("a.first.expense").alias("expense_1"),
        F.col("b.first.expense").alias("expense_2"),
        *([F.col("a.first_rank").alias("first_rank_1"), F.col("b.first_rank").alias("first_rank_2")] if with_ranks else []),
    )


def multi_name_cnpjs(facts: DataFrame) -> DataFrame:
    """Tax IDs whose facts carry two or more distinct non-null names."""
    names = facts.filter(F.col("cnpj").isNotNull() & F.col("legal_name").isNotNull()).select("cnpj", "legal_name").distinct()
    return names.groupBy("cnpj").count().filter(F.col("count") >= 2).select("cnpj")
