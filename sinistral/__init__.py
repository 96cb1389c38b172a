"""Spark-native processing of quarterly health-plan accounting ledgers.

The package turns landed ledger lines, raw archive members and the operator
registry into validated claims-expense facts, quarterly consolidations and
data-quality reports.  Every step is a DataFrame transformation, so the same
code runs on a laptop and on a cluster.
"""

__all__ = ["constants"]
