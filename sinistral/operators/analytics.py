"""Reports over consolidated and enriched quarterly expenses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sinistral.constants import MONEY_SUM

CONSOLIDATED_COLUMNS = ["cnpj", "legal_name", "quarter", "year", "total_expense", "mean_expense"]


def operator_quarter_change(consolidated: DataFrame) -> DataFrame:
    """Each row with the same company's total of the preceding calendar quarter, the change and growth.

    An equi-join on the previous (year, quarter), so quarters missing in
    between give null rather than the last seen total.
    """
    prev = consolidated.select(
        "cnpj",
        "legal_name",
        F.when(F.col("quarter") == 4, F.col("year") + 1).otherwise(F.col("year")).alias("year"),
        F.when(F.col("quarter") == 4, F.lit(1)).otherwise(F.col("quarter") + 1).alias("quarter"),
        F.col("total_expense").alias("prev_total"),
    )
    joined = consolidated.join(prev, ["cnpj", "legal_name", "quarter", "year"], "left")
    change = (F.col("total_expense") - F.col("prev_total")).cast(MONEY_SUM)
    growth = F.when(F.col("prev_total") != 0, change.cast("double") / F.col("prev_total").cast("double"))
    return joined.select(*CONSOLIDATED_COLUMNS, "prev_total", change.alias("change"), growth.alias("growth"))


def expense_outlier_scores(consolidated: DataFrame) -> DataFrame:
    """Each quarterly total against the company's own history: mean, sample deviation and z-score.

    The statistics run over all of a company's quarterly rows (one per
    quarter, so a window partition is bounded by the calendar, not the
    data).  ``zscore`` is null when the deviation is null (one quarter) or 0.
    """
    company = Window.partitionBy("cnpj", "legal_name")
    total = F.col("total_expense").cast("double")
    scored = consolidated.select(
        *CONSOLIDATED_COLUMNS,
        F.avg(total).over(company).alias("company_mean"),
        F.stddev_samp(total).over(company).alias("company_stddev"),
        F.count("*").over(company).alias("n_quarters"),
    )
    z = F.when(F.col("company_stddev") != 0, (total - F.col("company_mean")) / F.col("company_stddev"))
    return scored.withColumn("zscore", z)


def quarter_totals(consolidated: DataFrame) -> DataFrame:
    """Sum of total_expense per (year, quarter): one row per quarter."""
    return consolidated.groupBy("year", "quarter").agg(F.sum("total_expense").alias("_quarter_total"))


def operator_expense_share(consolidated: DataFrame) -> DataFrame:
    """Each row's share of its quarter's total expense (null when that total is zero).

    The per-quarter totals are one row per quarter, so they are broadcast.
    """
    totals = quarter_totals(consolidated)
    joined = consolidated.join(F.broadcast(totals), ["year", "quarter"], "left")
    share = F.when(
        F.col("_quarter_total") != 0, F.col("total_expense").cast("double") / F.col("_quarter_total").cast("double")
    )
    return joined.select(*CONSOLIDATED_COLUMNS, share.alias("share"))


def top_operators_by_quarter(consolidated: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest totals of each (year, quarter), ties broken by cnpj and legal_name.

    ``row_number() <= n`` plans as a per-partition group limit before the
    shuffle, so each task sends at most ``n`` rows per quarter.
    """
    w = Window.partitionBy("year", "quarter").orderBy(F.col("total_expense").desc(), "cnpj", "legal_name")
    ranked = consolidated.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= n).select(*CONSOLIDATED_COLUMNS, "rank")


def expense_by_state_modality(enriched: DataFrame) -> DataFrame:
    """Companies and total expense per (year, quarter, state, modality) of the enriched table."""
    return enriched.groupBy("year", "quarter", "state", "modality").agg(
        F.count_distinct("cnpj").alias("n_companies"),
        F.sum("total_expense").cast(MONEY_SUM).alias("total_expense"),
    )


def preview_per_archive(facts: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` facts of each archive by member, line and registry order (a group limit).

    Spark plans a partial group limit before the shuffle, so each task sends
    at most ``n`` rows per archive and no task sorts a whole archive.
    """
    w = Window.partitionBy("archive").orderBy("member", "line_no", "ord")
    ranked = facts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= n)
