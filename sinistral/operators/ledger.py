"""Ledger lines: current deliveries, the claims account, parsed balances and periods.

A ledger line row is ``(archive, member, line_no, landed_at, data, reg_ans,
cd_conta, descricao, vl_saldo_inicial, vl_saldo_final)``.  A member may be
delivered again later with corrected balances; only the latest delivery of
each (archive, member) is current, and rows equal in (archive, member,
line_no, landed_at) are copies of one line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sinistral.constants import CLAIMS_ACCOUNT, LATEST_ARCHIVES, MONEY
from sinistral.functions.money import parse_balance
from sinistral.functions.period import archive_period, is_archive_name
from sinistral.operators.joins import Dimension, join_dimension
from sinistral.session import dealt_by, fits_broadcast

LINE_KEY = ["archive", "member", "line_no", "landed_at"]
DELIVERY_KEY = ["archive", "member", "landed_at"]


def claims_only(lines: DataFrame, account: str = CLAIMS_ACCOUNT) -> DataFrame:
    """Lines whose description equals the claims account exactly (pushed to the scan)."""
    return lines.filter(F.col("descricao") == F.lit(account))


def latest_delivery_keys(lines: DataFrame) -> DataFrame:
    """``(archive, member, landed_at)`` of each member's latest delivery.

    A partial aggregation over three small columns: its shuffle carries one
    row per member and task, never the lines.
    """
    return lines.groupBy("archive", "member").agg(F.max("landed_at").alias("landed_at"))


def latest_deliveries(lines: DataFrame) -> Dimension:
    """:func:`latest_delivery_keys`, persisted and size-checked once for every join that uses it.

    It also names every archive on hand, so archive choices read it instead
    of scanning the lines again.
    """
    return Dimension.checked(latest_delivery_keys(lines).persist())


def current_lines(
    lines: DataFrame,
    keep: Column | None = None,
    columns: list[str] | None = None,
    deliveries: Dimension | None = None,
) -> DataFrame:
    """Lines of each member's latest delivery, copies collapsed.

    ``keep`` filters the lines (for example the claims account) before they
    are joined and de-duplicated, while the latest delivery is still decided
    over all of a member's lines.  ``columns`` (default: every column) are
    kept beside the line key.  Rows sharing a line key are copies of one
    line, so a distinct over the key and the kept columns collapses them: a
    hash aggregation with no sort.  Copies are few, so lines are shuffled first.
    ``deliveries`` may come from a wider set of lines (say, every archive):
    a member's latest delivery does not depend on other members.
    """
    deliveries = deliveries or latest_deliveries(lines)
    wanted = lines if keep is None else lines.filter(keep)
    kept = join_dimension(wanted, deliveries, DELIVERY_KEY, "left_semi", salt_from=["archive", "member", "line_no"])
    extra = [c for c in (columns if columns is not None else lines.columns) if c not in LINE_KEY]
    return dealt_by(kept.select(*LINE_KEY, *extra), LINE_KEY).distinct()


# What a claims line carries beyond its key: registration and both balances.
CLAIMS_LINE_COLUMNS = ["reg_ans", "vl_saldo_inicial", "vl_saldo_final"]


def current_claims_lines(
    lines: DataFrame,
    account: str = CLAIMS_ACCOUNT,
    columns: list[str] | None = None,
    deliveries: Dimension | None = None,
) -> DataFrame:
    """Current lines of the claims account with ``columns`` (default :data:`CLAIMS_LINE_COLUMNS`)."""
    keep = F.col("descricao") == F.lit(account)
    return current_lines(lines, keep=keep, columns=columns or CLAIMS_LINE_COLUMNS, deliveries=deliveries)


def with_expense(lines: DataFrame) -> DataFrame:
    """Add ``opening``, ``closing`` (parsed, two places) and ``expense`` = closing - opening."""
    opening = parse_balance("vl_saldo_inicial")
    closing = parse_balance("vl_saldo_final")
    parsed = lines.withColumns({"opening": opening, "closing": closing})
    return parsed.withColumn("expense", (F.col("closing") - F.col("opening")).try_cast(MONEY))


def derive_line_expense(lines: DataFrame) -> DataFrame:
    """Every delivered claims line, copies collapsed, with its parsed balances and expense."""
    claims = claims_only(lines).select(*LINE_KEY, "vl_saldo_inicial", "vl_saldo_final").distinct()
    return with_expense(claims).select(*LINE_KEY, "opening", "closing", "expense")


def with_archive_period(df: DataFrame) -> DataFrame:
    """Add ``quarter`` and ``year`` from the archive name."""
    quarter, year = archive_period("archive")
    return df.withColumns({"quarter": quarter, "year": year.cast("int")})


def archive_names(df: DataFrame) -> DataFrame:
    """Distinct quarterly archive names ``<d>T<yyyy>.zip`` of a table with an ``archive`` column."""
    return df.select("archive").distinct().filter(is_archive_name("archive"))


def select_latest_archives(names: DataFrame, n: int = LATEST_ARCHIVES) -> DataFrame:
    """The ``n`` greatest archive names of the greatest year: ``(archive, quarter, year)``.

    ``names`` holds distinct archive names, a few per calendar year, so the
    ranking runs in one small window; the result has at most ``n`` rows and
    is always safe to broadcast.
    """
    tagged = with_archive_period(names)
    everything = Window.partitionBy()
    newest_first = Window.partitionBy().orderBy(F.col("archive").desc())
    in_top_year = tagged.withColumn("_top", F.max("year").over(everything)).filter(F.col("year") == F.col("_top"))
    ranked = in_top_year.withColumn("_rank", F.row_number().over(newest_first))
    return ranked.filter(F.col("_rank") <= n).select("archive", "quarter", "year")


def in_archives(df: DataFrame, archives: DataFrame) -> DataFrame:
    """Rows of ``df`` whose archive is one of the (at most a few) selected archives."""
    return df.join(F.broadcast(archives.select("archive")), "archive", "left_semi")


def all_archive_lines(lines: DataFrame) -> DataFrame:
    """Lines of every archive named ``<d>T<yyyy>.zip``."""
    return lines.filter(is_archive_name("archive"))


__all__ = [
    "all_archive_lines",
    "archive_names",
    "claims_only",
    "current_claims_lines",
    "current_lines",
    "derive_line_expense",
    "fits_broadcast",
    "in_archives",
    "latest_deliveries",
    "latest_delivery_keys",
    "select_latest_archives",
    "with_archive_period",
    "with_expense",
]
