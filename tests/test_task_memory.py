"""Lines that hardly repeat are shuffled before they are grouped, so no task collects a whole input split."""

from __future__ import annotations

from sinistral.operators.joins import Dimension
from sinistral.operators.ledger import DELIVERY_KEY, current_lines

LINES = "archive string, member string, line_no long, landed_at timestamp, reg_ans string"


def groups_after_shuffle(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning")


def test_copies_of_current_lines_are_dropped_after_the_shuffle(spark):
    lines = spark.createDataFrame([], LINES)
    assert groups_after_shuffle(current_lines(lines, deliveries=Dimension(lines.select(*DELIVERY_KEY), True)))
