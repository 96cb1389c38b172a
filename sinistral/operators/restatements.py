"""Claims totals as they were known over time, while ledger members are delivered again.

A delivery counts from the day it landed until the member's next one
replaces it.  So each delivery adds its expenses at one moment and takes them
back at another, and running sums of these changes give every total ever known.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sinistral.constants import MONEY_SUM
from sinistral.functions.period import is_archive_name
from sinistral.operators.consolidate import GROUP_KEYS, valid_facts
from sinistral.operators.facts import match_registry
from sinistral.operators.joins import Dimension, join_dimension
from sinistral.operators.ledger import CLAIMS_LINE_COLUMNS, DELIVERY_KEY, LINE_KEY, claims_only, with_archive_period, with_expense
from sinistral.session import cut_lineage


def expense_changes(lines: DataFrame, registry: Dimension, after: dt.datetime | None = None) -> DataFrame:
    """What each moment (``at``) adds to a group's ``expense`` and to its number of ``facts``.

    Groups are those of the consolidation: tax ID, name, quarter and year of valid facts.
    With ``after``, only later changes are worked out, from the deliveries that landed or were replaced since.
    Appended to the changes known by then, they give the same rows as a run over everything.
    """
    quarterly = lines.filter(is_archive_name("archive"))
    of_member = Window.partitionBy("archive", "member").orderBy("landed_at")
    deliveries = quarterly.select(*DELIVERY_KEY).distinct().withColumn("replaced_at", F.lead("landed_at").over(of_member))
    if after is not None:
        deliveries = deliveries.filter((F.col("landed_at") > F.lit(after)) | (F.col("replaced_at") > F.lit(after)))
    dated = join_dimension(claims_only(quarterly), Dimension.checked(cut_lineage(deliveries)), DELIVERY_KEY, salt_from=["line_no"])
    claims = dated.select(*LINE_KEY, "replaced_at", *CLAIMS_LINE_COLUMNS).distinct()
    facts = match_registry(with_archive_period(with_expense(claims)), registry, keep=["landed_at", "replaced_at"])
    sums = (
        valid_facts(facts).dropna(subset=GROUP_KEYS).groupBy(*GROUP_KEYS, "landed_at", "replaced_at")
        .agg(F.coalesce(F.sum("expense"), F.lit(0)).cast(MONEY_SUM).alias("expense"), F.count("*").alias("facts"))
    )
    added = F.struct(F.col("landed_at").alias("at"), "expense", "facts")
    taken = F.struct(F.col("replaced_at").alias("at"), (-F.col("expense")).alias("expense"), (-F.col("facts")).alias("facts"))
    moments = sums.select(*GROUP_KEYS, F.inline(F.array(added, taken))).filter("at is not null")
    if after is not None:
        moments = moments.filter(F.col("at") > F.lit(after))
    return moments.groupBy(*GROUP_KEYS, "at").agg(F.sum("expense").cast(MONEY_SUM).alias("expense"), F.sum("facts").alias("facts"))


def restatement_history(changes: DataFrame) -> DataFrame:
    """The longest periods in which a group was known with one total: ``known_from``, ``known_to``, ``total_expense``.

    ``known_to`` is null while the total holds.  A group without facts is not known, so one that
    vanishes and returns has a gap between its periods.
    """
    group = Window.partitionBy(*GROUP_KEYS).orderBy("at")
    so_far = group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = changes.withColumn("total", F.when(F.sum("facts").over(so_far) > 0, F.sum("expense").over(so_far)))
    moved = totals.withColumn("before", F.lag("total").over(group)).filter(~F.col("total").eqNullSafe(F.col("before")))
    return moved.withColumn("known_to", F.lead("at").over(group)).filter("total is not null").select(
        "cnpj", "legal_name", F.col("quarter").cast("int"), F.col("year").cast("int"),
        F.col("at").alias("known_from"), "known_to", F.col("total").cast(MONEY_SUM).alias("total_expense"),
    )


def totals_known_at(history: DataFrame, when: dt.datetime) -> DataFrame:
    """The totals that a report written at ``when`` showed."""
    holds = (F.col("known_from") <= F.lit(when)) & (F.col("known_to").isNull() | (F.col("known_to") > F.lit(when)))
    return history.filter(holds).select(*GROUP_KEYS, "total_expense")
