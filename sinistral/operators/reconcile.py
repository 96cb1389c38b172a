"""Checks across ledger accounts, quarters, the registry over time, and damaged tax IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sinistral.constants import CLAIMS_ACCOUNT, MONEY_SUM
from sinistral.functions.cnpj import cnpj_is_valid
from sinistral.functions.money import parse_balance
from sinistral.functions.period import QUARTER_ARCHIVE
from sinistral.functions.text import registration_key
from sinistral.operators.joins import Dimension, join_dimension
from sinistral.operators.ledger import current_claims_lines, current_lines, with_archive_period, with_expense


def _total(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_SUM)


def nested_accounts(lines: DataFrame) -> DataFrame:
    """Claims expense per archive and operator, with and without accounts whose sub-accounts are summed too.

    An account's sub-accounts start with its code, so in sorted order the
    first of them follows it directly: one look at the next account tells a parent.
    Lines are summed per account first, so a large operator is a few rows.
    """
    claims = with_expense(current_claims_lines(lines, columns=["reg_ans", "cd_conta", "vl_saldo_inicial", "vl_saldo_final"]))
    accounts = claims.filter("reg_ans is not null").groupBy("archive", registration_key("reg_ans").alias("reg_key"), "cd_conta").agg(_total(F.col("expense")).alias("expense"))
    following = F.lead("cd_conta").over(Window.partitionBy("archive", "reg_key").orderBy("cd_conta"))
    marked = accounts.withColumn("parent", F.coalesce(following.startswith(F.col("cd_conta")), F.lit(False)))
    return marked.groupBy("archive", "reg_key").agg(
        _total(F.col("expense")).alias("total_expense"),
        _total(F.when(~F.col("parent"), F.col("expense"))).alias("detail_expense"),
        F.sort_array(F.collect_list(F.when(F.col("parent"), F.col("cd_conta")))).alias("parent_accounts"),
    )


def balance_continuity(lines: DataFrame) -> DataFrame:
    """Each account's opening balance beside its closing balance of the calendar quarter before.

    ``gap`` is their difference.  ``n_unread`` counts balances that are missing or no number; they add nothing.
    """
    # The latest delivery of a member is decided over all of its lines, so only then are lines left out.
    current = current_lines(
        lines.filter(F.col("archive").rlike(QUARTER_ARCHIVE)), keep=F.col("reg_ans").isNotNull(), columns=["reg_ans", "cd_conta", "vl_saldo_inicial", "vl_saldo_final"]
    )
    parsed = with_archive_period(current).select(
        registration_key("reg_ans").alias("reg_key"), "cd_conta", "year", "quarter",
        parse_balance("vl_saldo_inicial").alias("opening"), parse_balance("vl_saldo_final").alias("closing"),
    )
    sums = parsed.groupBy("reg_key", "cd_conta", "year", "quarter").agg(
        _total(F.col("opening")).alias("opening"), F.count_if(F.col("opening").isNull()).alias("unread"),
        _total(F.col("closing")).alias("closing"), F.count_if(F.col("closing").isNull()).alias("unread_closing"),
    )
    number = F.col("year") * 4 + F.col("quarter")
    before = F.lag(F.struct(number.alias("number"), "closing", "unread_closing")).over(Window.partitionBy("reg_key", "cd_conta").orderBy("year", "quarter"))
    return sums.withColumn("before", before).filter(F.col("before.number") == number - 1).select(
        "reg_key", "cd_conta", "year", "quarter",
        F.col("before.closing").alias("prev_closing"), "opening",
        (F.col("opening") - F.col("before.closing")).cast(MONEY_SUM).alias("gap"),
        (F.col("unread") + F.col("before.unread_closing")).alias("n_unread"),
    )


def filings_by_quarter(lines: DataFrame) -> DataFrame:
    """``n_lines`` and ``n_claims`` of every ``year``, ``quarter`` and ``reg_key`` in the current lines of quarterly archives."""
    current = current_lines(lines.filter(F.col("archive").rlike(QUARTER_ARCHIVE)), columns=["reg_ans", "descricao"])
    keyed = with_archive_period(current).withColumn("reg_key", registration_key("reg_ans"))
    return keyed.groupBy("year", "quarter", "reg_key").agg(
        F.count("*").alias("n_lines"), F.count_if(F.col("descricao") == CLAIMS_ACCOUNT).alias("n_claims")
    )


def repaired_tax_id(cnpj: Column | str) -> Column:
    """A tax ID's digits without a final '.0', with leading zeros put back where 1 to 13 digits remain."""
    text = F.col(cnpj) if isinstance(cnpj, str) else cnpj
    trimmed = F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")
    digits = F.regexp_replace(F.regexp_replace(trimmed, r"\.0\z", ""), "[^0-9]", "")
    return F.when(F.length(digits).between(1, 13), F.lpad(digits, 14, "0")).otherwise(digits)


def with_company(registry: DataFrame) -> DataFrame:
    """Registry rows with ``company``, their repaired tax ID, and whether it is valid then (``company_valid``)."""
    return registry.withColumn("company", repaired_tax_id("cnpj")).withColumn("company_valid", cnpj_is_valid("company"))


def expense_by_company(lines: DataFrame, registry: Dimension) -> DataFrame:
    """Claims expense of every quarter per repaired tax ID, and the part that only the repair recovers.

    ``registry`` is the output of :func:`with_company`.  It is reduced to one row for each registration and
    company before the join, so a line counts once per company however many rows name it.
    """
    companies = registry.df.filter("company_valid and reg_key is not null").groupBy("reg_key", "company").agg(F.max("cnpj_valid").alias("as_filed"))
    claims = with_archive_period(with_expense(current_claims_lines(lines))).withColumn("reg_key", registration_key("reg_ans"))
    met = join_dimension(claims.filter("reg_key is not null"), registry.derive(companies), ["reg_key"], salt_from=["archive", "member", "line_no"])
    totals = met.groupBy("company", "quarter", "year").agg(
        _total(F.col("expense")).alias("total_expense"), _total(F.when(~F.col("as_filed"), F.col("expense"))).alias("recovered_expense")
    )
    names = registry.df.filter("company is not null and legal_name is not null").groupBy("company").agg(F.min_by("legal_name", "ord").alias("legal_name"))
    named = join_dimension(totals, registry.derive(names), ["company"], "left", salt_from=["quarter", "year"])
    return named.select("company", "quarter", "year", "legal_name", "total_expense", "recovered_expense")
