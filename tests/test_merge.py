"""The merge table: later deliveries replace a member's rows; re-applying or reordering changes nothing."""

from __future__ import annotations

import datetime as dt
import os

from sinistral.constants import CLAIMS_ACCOUNT
from sinistral.operators.joins import Dimension
from sinistral.sources.registry import canonical_registry
from sinistral.streaming.merge import compact, data_dir, merge_deliveries, read_merged_facts

T1 = dt.datetime(2025, 10, 1)
T2 = dt.datetime(2025, 11, 1)

# Invented deliveries: the second one of m.csv corrects a balance and drops line 2.
FIRST = [
    ("3T2025.zip", "m.csv", 1, T1, "2025-07-01", "701", "41", CLAIMS_ACCOUNT, "0", "10,00"),
    ("3T2025.zip", "m.csv", 2, T1, "2025-07-01", "701", "41", CLAIMS_ACCOUNT, "0", "5,00"),
    ("3T2025.zip", "n.csv", 1, T1, "2025-07-01", "701", "41", CLAIMS_ACCOUNT, "1,00", "2,00"),
]
SECOND = [
    ("3T2025.zip", "m.csv", 1, T2, "2025-07-01", "701", "41", CLAIMS_ACCOUNT, "0", "12,00"),
    ("3T2025.zip", "m.csv", 1, T2, "2025-07-01", "701", "41", CLAIMS_ACCOUNT, "0", "12,00"),
]
LINE_SCHEMA = (
    "archive string, member string, line_no long, landed_at timestamp, data string, reg_ans string, "
    "cd_conta string, descricao string, vl_saldo_inicial string, vl_saldo_final string"
)


def _table(spark, table_dir):
    return sorted((r.member, r.line_no, str(r.expense), r.landed_at) for r in read_merged_facts(spark, table_dir).collect())


def test_merge_replaces_and_is_repeatable(spark, scratch_dir):
    registry = Dimension(
        canonical_registry(
            spark.createDataFrame(
                [(1, "000701", "11222333000181", "ALFA", "Cooperativa", "SP")],
                "ord long, registro_operadora string, cnpj string, razao_social string, modalidade string, uf string",
            )
        ),
        True,
    )
    first = spark.createDataFrame(FIRST, LINE_SCHEMA)
    second = spark.createDataFrame(SECOND, LINE_SCHEMA)
    expected = [("m.csv", 1, "12.00", T2), ("n.csv", 1, "1.00", T1)]

    in_order = os.path.join(scratch_dir, "in-order")
    assert merge_deliveries(first, registry, in_order) == 2
    assert merge_deliveries(second, registry, in_order) == 1
    assert _table(spark, in_order) == expected
    assert merge_deliveries(second, registry, in_order) == 0
    assert merge_deliveries(first, registry, in_order) == 0
    assert _table(spark, in_order) == expected

    # A compaction that stopped before naming its generation changes nothing; the next one leaves only rows that count.
    spark.range(3).write.parquet(data_dir(in_order, 1))
    assert _table(spark, in_order) == expected
    assert compact(spark, in_order) == data_dir(in_order, 0)
    assert spark.read.parquet(data_dir(in_order, 1)).count() == 2 and _table(spark, in_order) == expected
    assert merge_deliveries(second, registry, in_order) == 0
    third = spark.createDataFrame([(*FIRST[2][:3], T2, *FIRST[2][4:9], "9,00")], LINE_SCHEMA)
    assert merge_deliveries(third, registry, in_order) == 1
    assert _table(spark, in_order) == [expected[0], ("n.csv", 1, "8.00", T2)]
    assert compact(spark, os.path.join(scratch_dir, "nothing yet")) and _table(spark, os.path.join(scratch_dir, "nothing yet")) == []

    reversed_order = os.path.join(scratch_dir, "reversed")
    merge_deliveries(second, registry, reversed_order)
    merge_deliveries(first, registry, reversed_order)
    assert _table(spark, reversed_order) == expected
