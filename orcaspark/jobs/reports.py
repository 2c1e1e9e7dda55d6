"""Report queries: chart tables, display labels, exports, the bundle and the end-to-end chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orcaspark.config import DEFAULT_ANALYSIS
from orcaspark.jobs.analysis import EXECUTION_CTE, ENTITY_RATES_CTE, FOCUS_VS_PEERS_SQL
from orcaspark.operators import execution as ex
from orcaspark.plans import bundle as bu
from orcaspark.plans import charts as ch
from orcaspark.session import checkpointed, scratch_path
from orcaspark.sources import sinks
from orcaspark.sources.tables import read_ledger, read_table


def _execution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.function_execution(read_ledger(spark, tables_dir), DEFAULT_ANALYSIS)


def ranking_chart_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows behind the entity ranking chart."""
    return ch.ranking_chart_data(_execution(spark, tables_dir), DEFAULT_ANALYSIS)


def trend_chart_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows behind the focus-versus-median trend chart."""
    return ch.trend_chart_data(_execution(spark, tables_dir), DEFAULT_ANALYSIS)


def position_chart_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows behind the focus position chart, with display labels."""
    return ch.position_chart_data(_execution(spark, tables_dir), DEFAULT_ANALYSIS)


def report_display_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The focus scorecard's Brazilian display labels."""
    return ch.report_display_labels(_execution(spark, tables_dir), DEFAULT_ANALYSIS)


def ledger_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ledger as a CSV file set; return its text lines (header included)."""
    ledger = read_ledger(spark, tables_dir)
    sinks.write_csv(ledger, scratch_path(spark, "ledger-csv"))
    return sinks.csv_lines(ledger)


def locale_report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the entity ranking as one locale text file; return (rate_rank, text), header as 0."""
    ranking = ex.entity_ranking(_execution(spark, tables_dir), DEFAULT_ANALYSIS).transform(checkpointed)
    bu.write_report(ranking, [F.col("rate_rank").asc()], f"{scratch_path(spark, 'reports')}/entity_ranking.csv")
    lines = sinks.report_lines(ranking).select("rate_rank", "text")
    header = spark.createDataFrame([(0, sinks.report_header(ranking.columns))], "rate_rank int, text string")
    return header.unionByName(lines)


def report_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the five reports into a fresh folder; return the manifest."""
    return bu.report_bundle(read_ledger(spark, tables_dir), scratch_path(spark, "reports"), DEFAULT_ANALYSIS)


def reproduce_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, consolidate, validate and report, stopping at the first failing stage."""
    return bu.reproduce_all(
        spark,
        read_table(spark, tables_dir, "report_archives"),
        read_table(spark, tables_dir, "landed_lines"),
        read_table(spark, tables_dir, "function_names"),
        read_table(spark, tables_dir, "entity_registry"),
        scratch_path(spark, "chain"),
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

RANKING_CHART_DATA_SQL = f"""
WITH {EXECUTION_CTE}, {ENTITY_RATES_CTE}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rate_pct ASC NULLS LAST, entity_id, entity_name, state) AS INTEGER) AS plot_order,
       entity_id, entity_name, state, rate_pct, entity_id = '7000001' AS is_focus,
       (SELECT MEDIAN(rate_pct)::DOUBLE FROM entity_rates) AS median_rate_pct,
       (SELECT MIN(rate_pct) - 1 FROM entity_rates) AS baseline_pct
FROM entity_rates"""

TREND_CHART_DATA_SQL = f"""
WITH f AS ({FOCUS_VS_PEERS_SQL})
SELECT function_name, fiscal_year, entity_name, 'foco' AS series, rate_pct AS value FROM f
UNION ALL
SELECT function_name, fiscal_year, entity_name, 'mediana', peer_median_rate_pct FROM f"""
