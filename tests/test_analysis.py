"""Execution-rate queries against their reference SQL, on clean and on odd tables."""

from __future__ import annotations

import os

import pytest
from compare import assert_same

from orcaspark.jobs import analysis as A

CASES = [
    ("function_execution", A.FUNCTION_EXECUTION_SQL),
    ("entity_ranking", A.ENTITY_RANKING_SQL),
    ("entity_ranking_all_years", A.ENTITY_RANKING_ALL_YEARS_SQL),
    ("function_ranking", A.FUNCTION_RANKING_SQL),
    ("priority_function_trend", A.PRIORITY_FUNCTION_TREND_SQL),
    ("execution_by_state", A.EXECUTION_BY_STATE_SQL),
    ("overpayment_review", A.OVERPAYMENT_REVIEW_SQL),
    ("top_bottom_entities", A.TOP_BOTTOM_ENTITIES_SQL),
    ("lowest_rate_functions", A.LOWEST_RATE_FUNCTIONS_SQL),
    ("ranking_reference_line", A.RANKING_REFERENCE_LINE_SQL),
    ("execution_overview", A.EXECUTION_OVERVIEW_SQL),
    ("peer_stats", A.PEER_STATS_SQL),
    ("focus_vs_peers", A.FOCUS_VS_PEERS_SQL),
    ("focus_positions", A.FOCUS_POSITIONS_SQL),
    ("focus_scorecard", A.FOCUS_SCORECARD_SQL),
    ("function_rank_table", A.FUNCTION_RANK_TABLE_SQL),
    ("peer_comparison_all_entities", A.PEER_COMPARISON_ALL_ENTITIES_SQL),
    ("subfunction_share", A.SUBFUNCTION_SHARE_SQL),
    ("top_subfunction", A.TOP_SUBFUNCTION_SQL),
    ("subfunction_share_all_entities", A.SUBFUNCTION_SHARE_ALL_ENTITIES_SQL),
    ("liquidation_funnel", A.LIQUIDATION_FUNNEL_SQL),
    ("execution_rate_change", A.EXECUTION_RATE_CHANGE_SQL),
    ("stage_coverage", A.STAGE_COVERAGE_SQL),
    ("entity_function_history", A.ENTITY_FUNCTION_HISTORY_SQL),
    ("money_left_out", A.MONEY_LEFT_OUT_SQL),
    ("unusual_spending", A.UNUSUAL_SPENDING_SQL),
    ("totals_at_every_level", A.TOTALS_AT_EVERY_LEVEL_SQL),
    ("rate_change_causes", A.RATE_CHANGE_CAUSES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    tables = os.path.join(data_root, folder)
    df = getattr(A, name)(spark, tables)
    assert_same(df, sql, tables)
