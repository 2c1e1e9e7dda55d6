"""The table folder: one Parquet table per name under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orcaspark.schema import LEDGER_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name``; a missing table is an error raised by the reader."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger, reselected in its fixed column order."""
    return read_table(spark, tables_dir, "ledger").select(*LEDGER_COLUMNS)


def read_ledger_at(spark: SparkSession, path: str) -> DataFrame:
    """A ledger written by this package (Parquet, possibly partitioned by year)."""
    return spark.read.parquet(path).select(*LEDGER_COLUMNS)
