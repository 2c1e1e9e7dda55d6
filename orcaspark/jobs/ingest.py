"""Ingest queries: archives to landed text, landed text to the ledger.

Jobs that land text or write a ledger do so under a fresh folder in the session's shared
checkpoint location, starting from a copy of the given landed text or ledger, and return
DataFrames read back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orcaspark.config import DEFAULT_LAYOUT
from orcaspark.operators import consolidate as co
from orcaspark.operators import ingest as ing
from orcaspark.operators import versions as ve
from orcaspark.session import checkpointed, scratch_path
from orcaspark.sources import archives as ar
from orcaspark.sources import landed as la
from orcaspark.sources.tables import read_ledger, read_table


def _archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_archives")


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_lines")


def archive_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives under the download root with the year their folder names."""
    return ar.archive_manifest(_archives(spark, tables_dir), DEFAULT_LAYOUT)


def archive_member_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single report member of each archive, or why it cannot be used."""
    return ar.archive_member_scan(_archives(spark, tables_dir), DEFAULT_LAYOUT)


def archive_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered UTF-8 lines of every usable archive's report."""
    return ar.archive_report_lines(_archives(spark, tables_dir), DEFAULT_LAYOUT)


def landed_header_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed file judged: enough lines, exact header, readable text."""
    return la.header_contract(_landed(spark, tables_dir))


def landed_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed report rows parsed from valid landed files."""
    return la.report_rows(_landed(spark, tables_dir))


def locale_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed data lines whose fields or numbers cannot be parsed, with the reason."""
    return la.parse_failures(_landed(spark, tables_dir))


def _fresh_store(spark: SparkSession, tables_dir: str) -> str:
    store = scratch_path(spark, "landed")
    ing.import_landed(_landed(spark, tables_dir), store, DEFAULT_LAYOUT)
    return store


def ingest_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every archive's report, skipping valid targets; one status row per archive."""
    store = _fresh_store(spark, tables_dir)
    return ing.run_ingest(spark, _archives(spark, tables_dir), store, DEFAULT_LAYOUT)


def ingest_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statuses of a second ingest run over the landed text the first run left."""
    store = _fresh_store(spark, tables_dir)
    archives = _archives(spark, tables_dir)
    ing.run_ingest(spark, archives, store, DEFAULT_LAYOUT)
    return ing.run_ingest(spark, archives, store, DEFAULT_LAYOUT)


def ingest_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives per ingest status, every status listed."""
    return ing.status_counts(ingest_archives(spark, tables_dir))


def consolidate_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classified ledger built from all landed text (raises when a label is unclassified)."""
    output = f"{scratch_path(spark, 'ledger')}.parquet"
    return co.consolidate(_landed(spark, tables_dir), read_table(spark, tables_dir, "function_names"), output).ledger


def consolidate_csv_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger written as CSV and read back, with the usual words for missing values read as null."""
    output = f"{scratch_path(spark, 'ledger')}.csv"
    names = read_table(spark, tables_dir, "function_names")
    return co.consolidate(_landed(spark, tables_dir), names, output, missing=la.MISSING_WORDS).ledger


def _gated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified rows of all landed text, computed once and past the gate."""
    rows = co.classified_rows(_landed(spark, tables_dir), read_table(spark, tables_dir, "function_names"))
    rows = rows.transform(checkpointed)
    co.check_gate(rows)
    return rows


def resubmission_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the landed reports would change in the ledger, account by account; nothing is written to it."""
    return co.resubmission_changes(read_ledger(spark, tables_dir), _gated_rows(spark, tables_dir))


def ledger_year_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger with each entity's resubmitted years replaced by the newly consolidated rows."""
    store = scratch_path(spark, "ledger")
    read_ledger(spark, tables_dir).write.partitionBy("fiscal_year").parquet(store)
    return co.upsert_years(spark, store, _gated_rows(spark, tables_dir), materialized=True)


def reports_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every month and target, the report then in force and its totals."""
    return ve.reports_as_known(_archives(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

ARCHIVE_MANIFEST_SQL = r"""
WITH a AS (
  SELECT path, length, modification_time,
         regexp_extract(path, '/([^/]*)/[^/]*$', 1) AS folder,
         CASE WHEN starts_with(path, '/lake/zips/')
              THEN regexp_extract(substr(path, length('/lake/zips/') + 1), '^(.*)/[^/]*$', 1) END AS target
  FROM report_archives WHERE lower(path) LIKE '%.zip'
)
SELECT path, target, folder,
       CASE WHEN regexp_matches(folder, '^[0-9]{4}$') THEN folder::INTEGER END AS fiscal_year,
       regexp_matches(folder, '^[0-9]{4}$') AS year_ok, length, modification_time
FROM a"""

LANDED_HEADER_CONTRACT_SQL = r"""
WITH d AS (SELECT DISTINCT ON (path, line_no) path, line_no, text FROM landed_lines),
f AS (
  SELECT path, COUNT(*) AS lines,
         MAX(CASE WHEN line_no = 4 THEN regexp_replace(text, '\r$', '') END) AS header,
         BOOL_OR(contains(text, chr(65533))) AS broken
  FROM d GROUP BY path
)
SELECT path,
       CASE WHEN regexp_matches(regexp_extract(path, '/([^/]*)/[^/]*$', 1), '^[0-9]{4}$')
            THEN regexp_extract(path, '/([^/]*)/[^/]*$', 1)::INTEGER END AS fiscal_year,
       lines, header,
       COALESCE(header = 'Instituição;Cod.IBGE;UF;População;Coluna;Conta;Identificador da Conta;Valor', FALSE) AS header_ok,
       broken,
       lines >= 4 AND COALESCE(header = 'Instituição;Cod.IBGE;UF;População;Coluna;Conta;Identificador da Conta;Valor', FALSE)
         AND NOT broken AS valid
FROM f"""

