"""Every job with reference SQL returns exactly the rows the SQL states, on two table sizes."""

from __future__ import annotations

import os

import pytest

from sinistral.plans import expense_jobs as E
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [
    (E.filter_claims_account, E.FILTER_CLAIMS_ACCOUNT_SQL),
    (E.derive_line_expense, E.DERIVE_LINE_EXPENSE_SQL),
    (E.expense_facts_from_lines, E.EXPENSE_FACTS_FROM_LINES_SQL),
    (E.split_valid_facts, E.SPLIT_VALID_FACTS_SQL),
    (E.quarterly_sum_mean, E.QUARTERLY_SUM_MEAN_SQL),
    (E.consolidate_all_quarters, E.CONSOLIDATE_ALL_QUARTERS_SQL),
    (E.expense_volatility, E.EXPENSE_VOLATILITY_SQL),
    (E.volatility_all_quarters, E.VOLATILITY_ALL_QUARTERS_SQL),
    (E.invalid_cnpj_report, E.INVALID_CNPJ_REPORT_SQL),
    (E.rank_names_first_seen, E.RANK_NAMES_FIRST_SEEN_SQL),
    (E.name_conflict_pairs, E.NAME_CONFLICT_PAIRS_SQL),
    (E.multi_name_fact_rows, E.MULTI_NAME_FACT_ROWS_SQL),
    (E.preview_per_archive, E.PREVIEW_PER_ARCHIVE_SQL),
    (E.enrich_consolidated_job, E.ENRICH_CONSOLIDATED_SQL),
    (E.enrichment_row_guard, E.ENRICHMENT_ROW_GUARD_SQL),
    (E.operator_quarter_change, E.OPERATOR_QUARTER_CHANGE_SQL),
    (E.expense_by_state_modality, E.EXPENSE_BY_STATE_MODALITY_SQL),
    (E.expense_outlier_scores, E.EXPENSE_OUTLIER_SCORES_SQL),
    (E.top_operators_by_quarter, E.TOP_OPERATORS_BY_QUARTER_SQL),
    (E.operator_expense_share, E.OPERATOR_EXPENSE_SHARE_SQL),
    (E.stage_counts, E.STAGE_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    data_dir = os.path.join(data_root(), scale)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
