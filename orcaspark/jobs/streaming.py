"""Streaming queries run to completion over the tables (trigger: available now).

The ledger and the archive table are read as file streams; state, progress and outputs live in
fresh folders under the session's shared checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orcaspark.config import DEFAULT_ANALYSIS, DEFAULT_LAYOUT
from orcaspark.operators import ingest as ing
from orcaspark.schema import LEDGER_SCHEMA
from orcaspark.session import scratch_path
from orcaspark.sources.tables import read_table, table_path
from orcaspark.streaming import archives as sa
from orcaspark.streaming import execution as se
from orcaspark.streaming.sources import read_parquet_stream

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def streaming_execution_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The execution table maintained from the ledger read as a stream of appended rows."""
    work = scratch_path(spark, "execution-stream")
    stream = read_parquet_stream(spark, table_path(tables_dir, "ledger"), LEDGER_SCHEMA)
    se.run_execution_totals(stream, f"{work}/output", f"{work}/checkpoint", DEFAULT_ANALYSIS)
    return se.read_execution_totals(spark, f"{work}/output", DEFAULT_ANALYSIS)


def streaming_archive_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives ingested as they arrive, in modification-time order; one status per archive."""
    work = scratch_path(spark, "archive-stream")
    store = f"{work}/landed"
    ing.import_landed(read_table(spark, tables_dir, "landed_lines"), store, DEFAULT_LAYOUT)
    stream = read_parquet_stream(spark, table_path(tables_dir, "report_archives"), ARCHIVE_SCHEMA)
    sa.run_archive_ingest(stream, store, f"{work}/status", f"{work}/checkpoint", DEFAULT_LAYOUT)
    return sa.read_statuses(spark, f"{work}/status")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB): the batch execution table, which the stream must equal at the end.

STREAMING_EXECUTION_TOTALS_SQL = """
WITH s AS (
  SELECT fiscal_year, institution, entity_id, state, population, function_code, function_name,
         CAST(COALESCE(SUM(CASE WHEN stage = 'Despesas Empenhadas' THEN amount END), 0) AS DECIMAL(28,2)) AS committed,
         CAST(COALESCE(SUM(CASE WHEN stage = 'Despesas Pagas' THEN amount END), 0) AS DECIMAL(28,2)) AS paid
  FROM ledger
  WHERE account_type = 'função' AND stage IN ('Despesas Empenhadas', 'Despesas Pagas')
    AND fiscal_year IS NOT NULL AND institution IS NOT NULL AND entity_id IS NOT NULL
    AND state IS NOT NULL AND population IS NOT NULL AND function_code IS NOT NULL
    AND function_name IS NOT NULL
  GROUP BY fiscal_year, institution, entity_id, state, population, function_code, function_name
)
SELECT fiscal_year, institution, entity_id, state, population, function_code, function_name, committed, paid,
       CASE WHEN committed > 0 THEN paid::DOUBLE / committed::DOUBLE END AS rate,
       CASE WHEN committed > 0 THEN paid::DOUBLE / committed::DOUBLE * 100 END AS rate_pct,
       CAST(committed - paid AS DECIMAL(29,2)) AS unpaid,
       CASE WHEN population <> 0 THEN paid::DOUBLE / population::DOUBLE END AS paid_per_capita,
       fiscal_year NOT IN (2019, 2020, 2021, 2022, 2023, 2024) AS is_partial_year
FROM s"""
