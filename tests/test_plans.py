"""Physical-plan checks: the work stays in the JVM, scans are pruned, joins are equi-joins."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from orcaspark.config import DEFAULT_ANALYSIS
from orcaspark.jobs import analysis, ledger, quality, reports
from orcaspark.operators import execution as ex
from orcaspark.sources.tables import read_ledger_at

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

LEDGER_QUERIES = [
    (analysis, "function_execution"),
    (analysis, "entity_ranking"),
    (analysis, "function_ranking"),
    (analysis, "peer_stats"),
    (analysis, "focus_scorecard"),
    (analysis, "function_rank_table"),
    (analysis, "peer_comparison_all_entities"),
    (analysis, "subfunction_share_all_entities"),
    (analysis, "liquidation_funnel"),
    (analysis, "execution_rate_change"),
    (analysis, "entity_function_history"),
    (analysis, "stage_coverage"),
    (quality, "children_reconciliation"),
    (quality, "repeated_ledger_rows"),
    (ledger, "classify_accounts"),
    (ledger, "entity_roster"),
    (ledger, "missing_reports"),
    (ledger, "account_examples"),
    (quality, "check_total_accounts"),
    (quality, "check_entity_coverage"),
    (reports, "ranking_chart_data"),
    (reports, "position_chart_data"),
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("module,name", LEDGER_QUERIES, ids=[n for _, n in LEDGER_QUERIES])
def test_ledger_queries_stay_in_the_jvm_without_pair_joins(spark, data_root, module, name):
    plan = plan_text(getattr(module, name)(spark, os.path.join(data_root, "sf0.01")))
    assert not [node for node in PYTHON_NODES + PAIR_NODES if node in plan], plan


@pytest.mark.parametrize("name", ["focus_positions", "focus_scorecard", "function_rank_table"])
def test_ranks_read_the_ledger_once(spark, data_root, name):
    """All branches start from the stored execution table; none goes back to the ledger."""
    assert "ledger.parquet" not in plan_text(getattr(analysis, name)(spark, os.path.join(data_root, "sf0.01")))


def test_execution_scan_is_pruned_and_filtered(spark, data_root):
    plan = plan_text(analysis.function_execution(spark, os.path.join(data_root, "sf0.01")))
    read_schema = plan[plan.index("ReadSchema:") :].splitlines()[0]
    for unused in ("account_id", "subfunction_name", "account_name", "account_code"):
        assert unused not in read_schema
    pushed = plan[plan.index("PushedFilters:") :].splitlines()[0]
    assert "account_type" in pushed and "stage" in pushed


def test_year_filter_prunes_partitions(spark, data_root, scratch):
    path = os.path.join(scratch, "ledger")
    spark.read.parquet(os.path.join(data_root, "sf0.01", "ledger.parquet")).write.partitionBy("fiscal_year").parquet(path)
    execution = ex.function_execution(read_ledger_at(spark, path), DEFAULT_ANALYSIS)
    plan = plan_text(ex.entity_rates(execution, DEFAULT_ANALYSIS))
    partition_filters = plan[plan.index("PartitionFilters:") :].splitlines()[0]
    assert "fiscal_year" in partition_filters and "2024" in partition_filters


def test_zip_reading_is_the_only_python_step(spark, data_root):
    from orcaspark.jobs import ingest

    tables = os.path.join(data_root, "sf0.01")
    assert "MapInPandas" in plan_text(ingest.archive_report_lines(spark, tables))
    for name in ("landed_report_rows", "locale_parse_failures", "landed_header_contract", "archive_manifest"):
        plan = plan_text(getattr(ingest, name)(spark, tables))
        assert not [node for node in PYTHON_NODES if node in plan], name


def test_ingest_reads_only_the_addressed_targets(spark, data_root, scratch):
    from orcaspark.operators import ingest as ing

    tables = os.path.join(data_root, "sf0.01")
    store = os.path.join(scratch, "landed")
    ing.import_landed(spark.read.parquet(os.path.join(tables, "landed_lines.parquet")), store)
    archives = spark.read.parquet(os.path.join(tables, "report_archives.parquet")).filter("path LIKE '/lake/zips/AB/%'")
    landed = ing.store_for_archives(spark, store, archives)
    assert "dynamicpruningexpression" in plan_text(landed)
    assert {r["path"].split("/")[3] for r in landed.select("path").distinct().collect()} == {"AB"}
